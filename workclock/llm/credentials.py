"""Find credentials in texts, and link the parts of credentials that need several.

Strong candidates (an assignment such as ``password=...``, an access key id, a long hexadecimal string) are
reported wherever they stand.  Weak ones (a bare high-entropy string, a service address) are common in harmless
text.  They are reported only when complementary parts meet: the scopes of an access identifier, a secret and an
endpoint must overlap, a scope being the candidate's span widened by ``scope`` characters to both sides.
"""

from __future__ import annotations

import bisect
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workclock.llm.texts import read

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Weak candidates: strings of 32 to 64 base64 characters standing alone, and addresses with a scheme.
BARE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{32,64}={0,2}(?![A-Za-z0-9+/=_-])")
ENDPOINT = re.compile(r"""[a-z][a-z0-9+]{1,15}://[^\s"'<>]{4,}""")

#: Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "bare", "endpoint")
SCOPE = 400
#: Bits per character that a bare string needs to pass for a secret.
LEAST_ENTROPY = 3.5

Span = tuple[int, int, str]


def strong_spans(text: str) -> list[Span]:
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def entropy(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def _meets(span: Span, others: list[Span], widest: int, scope: int) -> bool:
    """Whether a span's scope overlaps the scope of another one; ``others`` are sorted by start."""
    low = bisect.bisect_left(others, (span[0] - 2 * scope - widest,))
    return any(o[1] + scope >= span[0] - scope for o in others[low:bisect.bisect_right(others, (span[1] + 2 * scope,))]
               if o != span)


def linked_spans(text: str, strong: list[Span], scope: int) -> list[Span]:
    """Weak candidates that meet both other parts of a credential."""
    taken = sorted(strong)
    access = [s for s in taken if s[2] == "access"]
    if not access:
        return []
    inside = lambda m: (i := bisect.bisect_left(taken, (m.end(),))) and any(s[1] > m.start() for s in taken[max(0, i - 3):i])
    bare = [(m.start(), m.end(), "bare") for m in BARE.finditer(text) if not inside(m) and entropy(m[0]) >= LEAST_ENTROPY]
    ends = [(m.start(), m.end(), "endpoint") for m in ENDPOINT.finditer(text)]
    secrets = sorted(bare + [s for s in taken if s[2] != "access"])
    widest = max((e - s for s, e, _ in taken + bare), default=0)
    meets = lambda s, *groups: all(_meets(s, g, widest, scope) for g in groups)
    return [s for s in bare if meets(s, access)] + [s for s in ends if meets(s, access, secrets)]


def find_spans(text: str | None, scope: int = SCOPE) -> list[Span]:
    """All reported spans of a text, by start and then kind; NULL has none."""
    if not text:
        return []
    strong = strong_spans(text)
    found = strong + (linked_spans(text, strong, scope) if strong else [])
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame, text: str = "text", scope: int = SCOPE) -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end) in characters, the end exclusive.

    Rows are judged one by one, so repeated rows and NULLs in other columns need no care.  NULL and empty texts give
    an empty array.  An existing column ``secrets`` is replaced.  Nothing is shuffled.
    """

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for s, e, k in find_spans(t, scope)] for t in batch])

    return docs.withColumn("secrets", spans(F.col(text)))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many credentials of each strong kind it holds, and where all reported parts stand."""
    found = find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    strong = F.filter("secrets", lambda s: s.kind.isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
