"""Find secrets in versioned texts with an incremental ledger of scanned contents.

Every version of a text is addressed by the SHA-256 of its content.  A ledger
table records which content was scanned by which version of which rule and what
it found.  A scan reads only contents that some rule version has not seen,
appends the new findings, and joins all findings back to every path that holds
the content.  So repeated and unchanged texts cost one hash, and changing one
rule scans for that rule alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.joins import counted_side
from tillroll.session import materialize, scratch_dir

LEDGER_SCHEMA = "content binary, rule string, rule_version int, spans array<struct<start:bigint,stop:bigint>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    A text in which ``hint`` matches nowhere can hold no finding.
    """

    name: str
    version: int
    pattern: str
    hint: str
    group: int = 0
    least: int = 1


_ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]"""

_KEY_BEGIN, _KEY_END = (rf"-----{side} [A-Z ]*PRIVATE KEY-----" for side in ("BEGIN", "END"))
#: All text up to the next line of dashes that begins or ends something.
_KEY_BODY = r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+"
#: What separates the lines of a key, also in quoted texts and in strings with escaped line ends.
_KEY_GAP = r"""(?:[\s>"'+,]|\\[nr])"""
#: Header fields and long runs of base64, then a last line that may be short.
_KEY_LINES = (
    rf"(?:{_KEY_GAP}*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:(?:{_KEY_GAP}*+[A-Za-z0-9+/=]{{16,}}+)++(?:(?:\r?\n|(?:\\r)?\\n)[ \t>]*+[A-Za-z0-9+/=]++(?=[\s\\\x22\x27]|$))?+)?+"
)

#: The rules in the order in which findings at one position are listed.
RULES = (
    Rule("assign", 1, _ASSIGNED + "+)", hint=_ASSIGNED + "{12})", group=2, least=12),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}", hint=r"AKIA[A-Z0-9]{14}"),
    Rule("hex", 1, r"[0-9a-f]{16,}", hint=r"[0-9a-f]{16}"),
    Rule("private_key", 2, f"{_KEY_BEGIN}(?:{_KEY_BODY}{_KEY_END}|{_KEY_LINES})", hint="PRIVATE KEY-----"),
)


def find_spans(text: Column, rule: Rule) -> Column:
    """Start and end (in code points, end exclusive) of a rule's leftmost non-overlapping matches.

    The text between the matches gives their positions.  A match that is too
    short is dropped only after matching, so the text it covers is not searched
    again.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, rule.pattern, -1)
    secret = lambda match: F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
    found = F.arrays_zip(F.transform(matches, F.char_length).alias("n"), F.transform(gaps, F.char_length).alias("gap"),
                         F.transform(matches, lambda m: F.char_length(secret(m)) >= rule.least).alias("ok"))
    empty = F.array().cast("array<struct<start:bigint,stop:bigint>>")
    start = F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans"))

    def step(state, match):
        at = state["at"] + match["gap"]
        end = at + F.coalesce(match["n"], F.lit(0))
        span = F.array(F.struct(at.alias("start"), end.alias("stop")))
        return F.struct(end.alias("at"), F.when(match["ok"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    hinted = F.coalesce(text.rlike(rule.hint), F.lit(False))
    return F.when(hinted, F.aggregate(found, start, step, lambda s: s["spans"])).otherwise(empty)


def read_ledger(spark, ledger: str) -> DataFrame:
    """The findings stored under a folder; no rows if it does not exist yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every version: ``path``, ``content``, ``findings`` (rule, start, stop).

    ``versions`` has ``path`` and ``text``, one row per version; null text is
    empty.  ``ledger`` names a folder on shared storage that grows with each scan.
    Every row gives one row, in which findings are sorted by start, then by the
    order of the rules.
    """
    spark = versions.sparkSession
    addressed = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "content", F.unhex(F.sha2("text", 256))
    )
    held = materialize(addressed.select("path", "content"))
    wanted = spark.createDataFrame([(r.name, r.version) for r in rules], "rule string, rule_version int")
    seen = read_ledger(spark, ledger).join(F.broadcast(wanted), ["rule", "rule_version"], "left_semi")
    done = seen.groupBy("content").agg(F.collect_set("rule").alias("done"))
    unseen = (
        held.groupBy("content").agg(F.min("path").alias("path"))
        .join(done, "content", "left")
        .withColumn("todo", F.array_except(F.array(*(F.lit(r.name) for r in rules)), F.coalesce("done", F.array().cast("array<string>"))))
        .where(F.size("todo") > 0)
        .select(F.col("path").alias("at_path"), F.col("content").alias("of_content"), "todo")
    )
    texts = addressed.join(
        counted_side(unseen), F.col("path").eqNullSafe(F.col("at_path")) & (F.col("content") == F.col("of_content"))
    )
    scanned = texts.select(
        "content",
        F.explode(F.filter(F.array(*(
            F.when(F.array_contains("todo", r.name), F.struct(
                F.lit(r.name).alias("rule"), F.lit(r.version).alias("rule_version"), find_spans(F.col("text"), r).alias("spans")))
            for r in rules
        )), lambda x: x.isNotNull())).alias("found"),
    ).select("content", "found.*")
    scanned.write.mode("append").parquet(ledger)

    order = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))))
    found = (
        read_ledger(spark, ledger).where(F.size("spans") > 0).join(F.broadcast(wanted), ["rule", "rule_version"], "left_semi")
        .select("content", "rule", F.explode("spans").alias("span"))
        .groupBy("content")
        .agg(F.sort_array(F.collect_set(F.struct("span.start", order[F.col("rule")].alias("place"), "span.stop", "rule"))).alias("found"))
        .select("content", F.transform("found", lambda f: F.struct(f["rule"].alias("rule"), f["start"].alias("start"), f["stop"].alias("stop"))).alias("findings"))
    )
    none = F.array().cast("array<struct<rule:string,start:bigint,stop:bigint>>")
    return held.join(found, "content", "left").select("path", "content", F.coalesce("findings", none).alias("findings"))


def redact(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """A text with every found span replaced by a mark; overlapping spans are replaced together."""
    state = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(s, f):
        keep = F.substring(text, (s["at"] + 1).cast("int"), (f["start"] - s["at"]).cast("int"))
        out = F.when(f["start"] >= s["at"], F.concat(s["out"], keep, F.lit(mark))).otherwise(s["out"])
        return F.struct(F.greatest(s["at"], f["stop"]).alias("at"), out.alias("out"))

    rest = lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.lit(2**31 - 1)))
    return F.when(F.size(findings) > 0, F.aggregate(findings, state, step, rest)).otherwise(text)


def redact_documents(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Documents with their secrets replaced by a mark and all other text untouched."""
    ledger = ledger or scratch_dir(docs.sparkSession, "secret-ledger")
    scanned = scan_versions(docs.select(F.col("doc_id").alias("path"), "text"), ledger, rules)
    found = counted_side(
        scanned.where(F.size("findings") > 0).select(F.col("content").alias("secret_content__"), F.col("findings").alias("secret_spans__")).dropDuplicates(["secret_content__"])
    )
    content = F.unhex(F.sha2(F.coalesce(docs["text"], F.lit("")), 256))
    marked = docs.join(found, content == F.col("secret_content__"), "left")
    return marked.select(*(
        redact(docs["text"], F.coalesce("secret_spans__", F.array().cast("array<struct<rule:string,start:bigint,stop:bigint>>"))).alias("text") if c == "text" else docs[c]
        for c in docs.columns
    ))
