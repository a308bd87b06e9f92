"""Secrets in versioned texts, found once per distinct content.

Every version of a document is addressed by the SHA-256 of its text, its blob.
A ledger below a given folder records which rule versions have scanned which
blobs and what they found, so a later run reads only blobs that are new and
rules that changed. Findings then go back to every document with that blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.quality_cascade import bound
from paylens.llm.storage import written
from paylens.session import new_run_dir

# Characters that mark matches; no rule matches them.
_EDGE, _MIDDLE, _STAND_IN = "\x00", "\x01", "\x02"
_SPANS = "array<struct<start:bigint,end:bigint>>"
# Matches handled together: running positions then cost little time for any number of matches.
_GROUP = 64
_LEDGER = f"blob binary, scans array<struct<rule:string,spans:{_SPANS}>>"


@dataclass(frozen=True)
class SecretRule:
    """Leftmost, non-overlapping matches of ``lead`` then ``value``; short ones are dropped afterwards."""

    kind: str
    version: int
    lead: str
    value: str
    least_length: int = 0
    least_value_length: int = 0

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    SecretRule("assign", 1, r"""(?i)((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)""",
               r"([A-Za-z0-9+/_.=-]+)", least_value_length=8),
    SecretRule("access", 1, "(AKIA)", "([A-Z0-9]+)", least_length=16),
    SecretRule("hex", 1, "()", "([0-9a-f]{32,})"),
    # Words are taken without going back, so that very long runs of them can't exhaust the stack.
    SecretRule("private_key", 2, "(-----BEGIN )", "((?:[A-Z]+ )*+(?<= PRIVATE )KEY-----)"),
    SecretRule("web_token", 1, r"(eyJ[A-Za-z0-9_-]{8,}\.)", r"(eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})"),
)


def _unmarked(text: Column) -> Column:
    """A text of the same length without the characters that mark matches."""
    marked = text.contains(_EDGE) | text.contains(_MIDDLE)
    return F.when(marked, F.translate(text, _EDGE + _MIDDLE, _STAND_IN * 2)).otherwise(text)


def _grouped(items: Column) -> Column:
    """An array cut into arrays of at most ``_GROUP`` items."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_GROUP))
    return F.transform(starts, lambda i: F.slice(items, i, _GROUP))


def matches(text: Column, rule: SecretRule) -> Column:
    """Start and end (exclusive) in code points of a rule's matches in a text from ``_unmarked``."""
    marked = F.regexp_replace(text, F.lit(rule.lead + rule.value), F.lit(f"{_EDGE}$1{_MIDDLE}$2{_EDGE}"))
    none = F.array().cast(_SPANS)

    def step(state: Column, piece: Column) -> Column:
        value_length = F.length(F.substring_index(piece, _MIDDLE, -1))
        is_match = piece.contains(_MIDDLE)
        end = (state["at"] + F.length(piece) - is_match.cast("int")).cast("long")
        keep = is_match & (end - state["at"] >= rule.least_length) & (value_length >= rule.least_value_length)
        span = F.struct(state["at"].alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(keep, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    def group_step(state: Column, pieces: Column) -> Column:
        found = F.aggregate(pieces, F.struct(state["at"].alias("at"), none.alias("spans")), step)
        return bound(found, lambda f: F.struct(f["at"].alias("at"), F.array_append(state["groups"], f["spans"]).alias("groups")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_SPANS}>").alias("groups"))
    return bound(marked, lambda m: F.when(m.contains(_EDGE), bound(F.split(m, _EDGE), lambda pieces: F.flatten(
        F.aggregate(_grouped(pieces), start, group_step)["groups"]))).otherwise(none))


def masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with its ``spans``, sorted by start, replaced by ``mask``; spans that overlap share one."""
    def cut(source: Column, begin: Column, length: Column) -> Column:
        return source.substr((begin + 1).cast("int"), length.cast("int"))

    def replaced(part: Column, begin: Column, group: Column) -> Column:
        """A part of the text, starting at ``begin``, that ends with the group's last span."""
        def step(state: Column, span: Column) -> Column:
            clear = cut(part, state["at"] - begin, span["start"] - state["at"])
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
                span["start"] >= state["at"], F.concat(state["pieces"], F.array(clear, F.lit(mask))))
                .otherwise(state["pieces"]).alias("pieces"))

        start = F.struct(begin.alias("at"), F.array().cast("array<string>").alias("pieces"))
        return F.array_join(F.aggregate(group, start, step)["pieces"], "")

    def group_step(state: Column, group: Column) -> Column:
        end = F.greatest(state["at"], F.array_max(F.transform(group, lambda span: span["end"])))
        return bound(cut(text, state["at"], end - state["at"]), lambda part: F.struct(
            end.alias("at"), F.array_append(state["parts"], replaced(part, state["at"], group)).alias("parts")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(_grouped(spans), start, group_step, lambda state: F.concat(
        F.array_join(state["parts"], ""), cut(text, state["at"], F.length(text))))


def _read_ledger(spark, ledger: str) -> DataFrame:
    try:
        return spark.read.schema(_LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def blob_of(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def update_ledger(docs: DataFrame, ledger: str, rules=RULES) -> DataFrame:
    """Scan what the ledger hasn't seen, record it, and return ``doc_id`` and ``blob`` of every row.

    Of the documents with a new blob, the one with the smallest id is read.
    """
    spark = docs.sparkSession
    paths = written(docs.select("doc_id", blob_of(F.col("text")).alias("blob")), "secret-scan")
    seen = _read_ledger(spark, ledger).select("blob", F.explode("scans.rule").alias("rule")) \
        .groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    keys = F.array(*[F.lit(rule.key) for rule in rules])
    unseen = F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>")))
    due = paths.groupBy("blob").agg(F.min("doc_id").alias("path")).join(seen, "blob", "left") \
        .select("blob", "path", unseen.alias("due")).filter(F.size("due") > 0)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    read = due.join(texts, F.col("path").eqNullSafe(F.col("doc_id")) & (F.col("blob") == blob_of(F.col("text"))))
    scans = F.array_compact(F.array(*[
        F.when(F.array_contains("due", rule.key),
               F.struct(F.lit(rule.key).alias("rule"), matches(F.col("text"), rule).alias("spans")))
        for rule in rules]))
    read = read.select("blob", "due", _unmarked(F.col("text")).alias("text"))
    read.select("blob", scans.alias("scans")).dropDuplicates(["blob"]).write.mode("append").parquet(ledger)
    return paths


def blob_findings(spark, ledger: str, rules=RULES) -> DataFrame:
    """``blob`` and ``found`` (start, rank of the rule, end, kind; in this order) of blobs with findings."""
    ranks = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.key, i)])
    scans = _read_ledger(spark, ledger).select("blob", F.explode("scans").alias("scan")) \
        .filter(F.col("scan.rule").isin(*[rule.key for rule in rules]) & (F.size("scan.spans") > 0))
    found = scans.select("blob", F.transform("scan.spans", lambda span: F.struct(
        span["start"].alias("start"), ranks[F.col("scan.rule")].alias("rank"), span["end"].alias("end"),
        F.substring_index("scan.rule", "@", 1).alias("kind"))).alias("found"))
    return found.groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list("found"))).alias("found"))


def scan_documents(docs: DataFrame, ledger: str | None = None, rules=RULES) -> DataFrame:
    """``doc_id`` and ``found`` of every row: each secret's start, rank of its rule, end and kind.

    Null texts count as empty, and a document without secrets has an empty
    list. Repeated rows and ids, null ids and other columns are fine. Without a
    ``ledger`` folder everything is new.
    """
    spark = docs.sparkSession
    ledger = ledger or f"{new_run_dir(spark, 'secret-ledger')}/blobs"
    paths = update_ledger(docs, ledger, rules)
    # Written first, so that Spark can split the many documents that share a text.
    found = written(blob_findings(spark, ledger, rules), "secret-scan")
    empty = F.array().cast(found.schema["found"].dataType)
    return paths.join(found, "blob", "left").select("doc_id", F.coalesce("found", empty).alias("found"))


def redact_secrets(docs: DataFrame, ledger: str | None = None, rules=RULES, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mask``; ``n_chars`` follows where it exists.

    All other columns and rows stay as they are, repeated rows and null texts included.
    """
    spark = docs.sparkSession
    ledger = ledger or f"{new_run_dir(spark, 'secret-ledger')}/blobs"
    update_ledger(docs, ledger, rules)
    found = written(blob_findings(spark, ledger, rules), "secret-scan")
    text = F.col("doc.text")
    joined = docs.select(F.struct("*").alias("doc")).join(found, blob_of(text) == F.col("blob"), "left") \
        .withColumn("text", F.when(F.col("found").isNull(), text).otherwise(masked(text, F.col("found"), mask)))
    columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("found").isNull(), F.col("doc.n_chars")) \
            .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)
    return joined.select(*[columns.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns])
