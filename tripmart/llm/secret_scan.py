"""Finding credentials in documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.automaton import Rule, Scanner
from tripmart.llm.tables import table

#: Assigned values, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        "([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
        "|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']? *[:=] *[\"']?",
        "[A-Za-z0-9+/_.=-]",
        12,
    ),
    Rule("access", "AKIA", "[A-Z0-9]", 14),
    Rule("hex", "", "[0-9a-f]", 16),
)
#: Tokens that their issuers mark with a prefix.
PREFIXED_RULES = (
    Rule("github", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("google", "AIza", "[A-Za-z0-9_-]", 35),
)
RULES = BASE_RULES + PREFIXED_RULES


@lru_cache(maxsize=2)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets of each document, as doc_id and secrets, an array of (kind, start, end).

    Offsets count characters, end excluded; the array is sorted by start and then
    by the order of the rules. Null and empty texts have no secrets and keep their
    row, as do repeated rows. Columns other than doc_id and text are ignored.
    """

    def scan(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in rows:
            found = [_in_characters(text.as_py() or b"", rules) for text in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    rows = documents.select("doc_id", F.col("text").cast("string"))
    key = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {key}, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def _in_characters(text: bytes, rules: tuple[Rule, ...]) -> list[dict]:
    spans, byte, character, found = scanner(rules).spans(text), 0, 0, []
    for start, end, rule in spans:
        character += len(text[byte:start].decode("utf-8", "replace"))
        byte = start
        found.append({"kind": rules[rule].kind, "start": character, "end": character + end - start})
    return found


def secret_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the base kinds, a digest of their spans and all spans as text."""
    found = find_secrets(table(spark, folder, "documents"))
    base = [rule.kind for rule in BASE_RULES]

    def joined(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of_kinds(*kinds):
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(joined(of_kinds(*base)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
