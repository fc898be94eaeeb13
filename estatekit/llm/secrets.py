"""Scan versioned texts for credentials, reading every distinct text once.

Each version of a file is addressed by the SHA-256 of its text (its blob). A
ledger records, for every blob and rule version that was scanned, the spans
found. A run scans only pairs that the ledger lacks, appends them in one
write, and joins the findings back to every path that holds the blob. All of
it is DataFrame code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm.storage import stored
from estatekit.session import run_dir
from estatekit.sources.tables import path_exists

LEDGER_SCHEMA = "blob binary, rule string, version int, spans array<struct<start: long, stop: long>>"


@dataclass(frozen=True)
class Rule:
    """A pattern; matches whose ``group`` has fewer than ``least`` characters are no findings."""

    name: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1


# In the order in which findings that start together are listed.
RULES = (
    Rule("assign", r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd])|(?:[Pp][Aa][Ss][Ss][Ww][Dd])|(?:[Ss][Ee][Cc][Rr][Ee][Tt])"""
                   r"""|(?:[Tt][Oo][Kk][Ee][Nn])|(?:[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 1),
)


def find_spans(text: F.Column, rule: Rule) -> F.Column:
    """Leftmost non-overlapping findings of a rule as character spans.

    The text between matches and the matches themselves are measured in
    turn, which gives each match its place.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.split(text, rule.pattern, -1)
    zero = F.lit(0).cast("long")
    span = "struct<start: long, stop: long>"

    def step(state, pair):
        start = state["to"] + F.length(pair["gap"])
        stop = start + F.length(pair["match"])
        size = F.length(pair["match"] if rule.group == 0 else F.regexp_extract(pair["match"], rule.pattern, rule.group))
        new = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct(stop.alias("to"), F.when(size >= rule.least, F.concat(state["spans"], new))
                        .otherwise(state["spans"]).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)),
                       lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    walk = F.aggregate(pairs, F.struct(zero.alias("to"), F.array().cast(f"array<{span}>").alias("spans")), step,
                       lambda state: state["spans"])
    return F.when(F.size(found) > 0, walk).otherwise(F.array().cast(f"array<{span}>"))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """What earlier runs have scanned, or an empty ledger."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def scan_new_blobs(versions: DataFrame, ledger: str, *, path: str = "path", text: str = "text",
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger lacks, append it, and return (path, blob) of every version.

    ``path`` must tell versions apart; rows without one are scanned as well.
    """
    spark = versions.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    blobs = stored(versions.select(F.col(path).alias("path"), F.unhex(F.sha2(body, 256)).alias("blob")), "blobs")
    names = {f"{r.name}:{r.version}": r for r in rules}
    seen = (read_ledger(spark, ledger).groupBy("blob")
            .agg(F.collect_set(F.concat_ws(":", "rule", F.col("version").cast("string"))).alias("seen")))
    every = F.array(*[F.lit(n) for n in names])
    due = (blobs.groupBy("blob").agg(F.min("path").alias("path")).join(seen, "blob", "left")
           .withColumn("due", F.array_except(every, F.coalesce("seen", F.array().cast("array<string>"))))
           .where(F.size("due") > 0).select("path", "blob", "due"))
    texts = versions.select(F.col(path).alias("at"), body.alias("body"), F.unhex(F.sha2(body, 256)).alias("content"))
    found = texts.join(due, F.col("at").eqNullSafe(F.col("path")) & (F.col("content") == F.col("blob"))).select(
        "blob", F.array(*[F.when(F.array_contains("due", n), F.struct(
            F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"), find_spans(F.col("body"), r).alias("spans")))
            for n, r in names.items()]).alias("scans"))
    (found.select("blob", F.explode("scans").alias("scan")).where("scan is not null")
     .select("blob", "scan.*").write.mode("append").parquet(ledger))
    return blobs


def secret_findings(versions: DataFrame, ledger: str, *, path: str = "path", text: str = "text",
                    rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of the given rules for every version, scanning only what is new to the ledger.

    Returns ``path`` and ``findings``, an array of (start, rank, kind, stop)
    in text order, where ``rank`` is the rule's place in ``rules``. Offsets
    count characters and ``stop`` is exclusive. A null text counts as empty
    and has no findings; copies share one scan; an empty table gives none.
    """
    blobs = scan_new_blobs(versions, ledger, path=path, text=text, rules=rules)
    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(f"{r.name}:{r.version}"), F.lit(i))])
    known = (read_ledger(versions.sparkSession, ledger)
             .withColumn("rank", rank[F.concat_ws(":", "rule", F.col("version").cast("string"))])
             .where(F.col("rank").isNotNull() & (F.size("spans") > 0)))
    per_blob = known.groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), F.col("rank").alias("rank"), F.col("rule").alias("kind"), s["stop"].alias("stop"))))))).alias("findings"))
    none = F.array().cast("array<struct<start: long, rank: int, kind: string, stop: long>>")
    return (blobs.join(per_blob, "blob", "left")
            .select(F.col("path").alias(path), F.coalesce("findings", none).alias("findings")))


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of each kind, a digest of the base kinds' spans, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = secret_findings(docs, f"{run_dir(spark, 'secrets')}/ledger", path="doc_id")
    many = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(
        ":", f["kind"], f["start"].cast("string"), f["stop"].cast("string"))), ",")
    return found.select("doc_id", many("assign"), many("access"), many("hex"),
                        F.sha2(listed(F.filter("findings", lambda f: f["rank"] < 3)), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))
