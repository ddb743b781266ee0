"""Secret scans over every version of every file, through a ledger of scanned blobs.

Texts are content-addressed by SHA-256, so a text that occurs under many paths
or in many versions is one blob. The ledger remembers which rule versions have
seen which blob. A scan reads only blobs with an unseen rule version, appends
what it did to the ledger, and joins the findings back to all paths. Changing a
rule changes its version, so that one rule runs again over all blobs and the
others do not.

Defined results: a null text is an empty text; rows with a null path and
repeated rows each get their findings; other columns of the input are ignored;
an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.llm.batches import in_slices, map_texts
from transitpulse.session import job_dir, table_path


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches are secrets when ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int
    group: int = 0

    @property
    def version(self) -> str:
        return hashlib.sha256(repr((self.pattern, self.group, self.least)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 64),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 24),
)

_LEDGER = "blob string, versions array<string>, findings array<struct<version:string,start:int,end:int>>"


def find(rule: Rule, text: str) -> list[tuple[int, int]]:
    """Leftmost, non-overlapping matches of a rule that are long enough, as code point spans."""
    return [m.span() for m in re.finditer(rule.pattern, text) if m.end(rule.group) - m.start(rule.group) >= rule.least]


def _scan(rules: Sequence[Rule]):
    by_version = {r.version: r for r in rules}
    found_type = pa.list_(pa.struct([("version", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [
                [{"version": v, "start": a, "end": b} for v in pending for a, b in find(by_version[v], text.as_py())]
                for text, pending in zip(batch["text"], batch["versions"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [batch["blob"], batch["versions"], pa.array(found, found_type)], ["blob", "versions", "findings"]
            )

    return run


def _blobs(versions: DataFrame, path: str, text: str) -> DataFrame:
    body = F.coalesce(F.col(text), F.lit(""))
    return versions.select(F.col(path).alias("path"), F.sha2(body, 256).alias("blob"), body.alias("text"))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """One row per blob: the rule versions that have seen it, and their findings."""
    return (
        spark.read.schema(_LEDGER)
        .parquet(ledger)
        .groupBy("blob")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("versions"))).alias("versions"),
            F.array_distinct(F.flatten(F.collect_list("findings"))).alias("findings"),
        )
    )


def scan(
    versions: DataFrame, ledger: str, path: str = "path", text: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Secrets of every row of ``versions``: path, blob, findings (kind, start, end), ordered by start.

    ``ledger`` is a shared folder that later scans are given again. Only small
    rows are grouped by blob; each unseen blob is then scanned from one of its
    rows, so a text with any number of copies is read once.
    """
    spark = versions.sparkSession
    rows = _blobs(versions, path, text)
    wanted = F.array(*[F.lit(r.version) for r in rules])
    # Made without Python, whose workers would stay in memory beside those of the scan.
    spark.range(0).select(F.from_json(F.lit(None).cast("string"), _LEDGER).alias("row")).select("row.*").write.mode("append").parquet(ledger)
    pending = (
        rows.groupBy("blob")
        .agg(F.min("path").alias("path"))
        .join(read_ledger(spark, ledger).select("blob", F.col("versions").alias("seen")), "blob", "left")
        .select(F.col("blob").alias("due_blob"), F.col("path").alias("due_path"), F.array_except(wanted, F.coalesce("seen", F.array())).alias("versions"))
        .where(F.size("versions") > 0)
    )
    same_row = F.col("path").eqNullSafe(F.col("due_path")) & (F.col("blob") == F.col("due_blob"))
    due = rows.join(pending, same_row).select("blob", "versions", "text")
    map_texts(due, _scan(rules), _LEDGER).write.mode("append").parquet(ledger)

    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.version, i)])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    current = F.filter("findings", lambda x: F.array_contains(wanted, x["version"]))
    ordered = F.array_sort(
        F.transform(current, lambda x: F.struct(x["start"].alias("start"), order[x["version"]].alias("rule"), x["end"].alias("end")))
    )
    found = F.transform(
        ordered, lambda x: F.struct(F.get(kinds, x["rule"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
    )
    done = read_ledger(spark, ledger).select("blob", found.alias("findings"))
    return rows.select("path", "blob").join(done, "blob", "left").select("path", "blob", "findings")


def _joined(findings) -> F.Column:
    return F.concat_ws(
        ",", F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string")))
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three basic kinds and all spans as text.

    The ledger stays in the shared folder, so a later run scans only texts that are new since.
    """
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    found = scan(docs, job_dir(spark, "secret-ledger", base_dir), path="doc_id")
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("findings", lambda x: x["kind"].isin([r.kind for r in BASE_RULES]))
    return found.select(
        F.col("path").alias("doc_id"),
        *[count(r.kind) for r in BASE_RULES],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("findings")).alias("spans"),
    )


def mask_secrets(docs: DataFrame, ledger: str, mask: str = "<secret>") -> DataFrame:
    """Documents with every secret replaced by ``mask``; ``n_chars`` follows the new text."""
    found = scan(docs, ledger, path="doc_id").where(F.size("findings") > 0)
    spans = found.select(F.col("path").alias("_id"), F.col("blob").alias("_blob"), "findings").distinct()
    same = docs["doc_id"].eqNullSafe(spans["_id"]) & (F.sha2(F.coalesce(docs["text"], F.lit("")), 256) == spans["_blob"])
    # Overlapping spans are masked once: each step keeps what lies between the end so far and the next start.
    step = lambda at, x: F.struct(
        F.greatest(at["end"], x["end"]).alias("end"),
        F.when(x["start"] < at["end"], at["text"])
        .otherwise(F.concat(at["text"], F.substr(docs["text"], at["end"] + 1, x["start"] - at["end"]), F.lit(mask)))
        .alias("text"),
    )
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    rest = lambda at: F.concat(at["text"], F.substr(docs["text"], at["end"] + 1, F.length(docs["text"])))
    text = F.when(spans["findings"].isNull(), docs["text"]).otherwise(F.aggregate(spans["findings"], start, step, rest))
    columns = [text.alias(c) if c == "text" else docs[c] for c in docs.columns]
    out = docs.join(spans, same, "left").select(*columns)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
