"""workclock: working-time KPIs of business processes on Spark.

Given an event log and a calendar of valid (working) hours, workclock finds each
process's milestones, the periods in which the process was blocked, and the net
working minutes between milestones.  Everything is expressed with DataFrame
operations (windows, equi-joins on time bins, aggregations and a broadcast
calendar clock) so that the work is partitioned and shuffled by Spark.
"""

__version__ = "0.1.0"
