"""Secrets in texts, scanned once for each distinct text.

Texts are addressed by their SHA-256, like blobs of a version store. A ledger
remembers which blob was scanned under which version of the rules, so a later
run scans only new blobs, and all of them after a change of the rules. Findings
are joined back to every document that holds the blob.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "\x01", "\x02"  # put around matches; in texts they count as another control character
SPANS = "array<struct<start:int,kind:int,end:int>>"
BLOCK = 128  # numbers that are folded one after the other, see _before
PIECE = 1024  # code points in a piece of a text that is masked


@dataclass(frozen=True)
class Rule:
    """A regular expression; ``hint`` stands in every text that matches, ``least`` is the shortest group 2 that counts."""

    kind: str
    pattern: str
    hint: str = ""
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", "AKIA"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", "PRIVATE KEY"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}", "gh"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", "eyJ"),
    Rule("url_login", r"://[^\s/:@]+:[^\s/@]+@", "://"),
)


def rules_version(rules: tuple[Rule, ...]) -> str:
    import hashlib

    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _before(numbers: Column, fold: Callable[[Column, Column], Column]) -> Column:
    """For each of ``numbers``, the fold of 0 and all numbers before it.

    Spark copies what a fold holds at every step, so a long list is folded in
    blocks, and then over the blocks; the time stays far from its square.
    """
    def run(values: Column, number: Callable[[Column], Column]) -> Column:
        return F.aggregate(values, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(fold(F.element_at(done, -1), number(x)))))

    def join(blocks: Column) -> Column:
        bases = run(blocks, lambda b: F.element_at(b, -1))  # one more than there are blocks
        return F.flatten(F.zip_with(blocks, F.slice(bases, 1, F.size(blocks)), lambda block, base: F.transform(
            F.slice(block, 1, F.size(block) - 1), lambda x: fold(base, x))))

    def split(values: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(values), F.lit(BLOCK))
        return _once(F.transform(firsts, lambda k: run(F.slice(values, k, BLOCK), lambda x: x)), join)

    return _once(numbers, lambda values: F.when(F.size(values) > 0, split(values)).otherwise(F.array().cast("array<int>")))


def _matches(text: Column, rule: Rule, kind: int) -> Column:
    """Spans of the leftmost non-overlapping matches, in code points, end exclusive."""
    none = F.array().cast(SPANS)

    def measure(part: Column) -> Column:
        match = F.substring_index(part, CLOSE, 1)
        counts = F.length(F.regexp_extract(match, rule.pattern, 2)) >= rule.least if rule.least else F.lit(True)
        found = part.contains(CLOSE)
        return F.struct((F.length(part) - found.cast("int")).alias("size"), F.when(found & counts, F.length(match)).alias("match"))

    def place(parts: Column) -> Column:
        starts = _before(F.transform(parts, lambda x: x["size"]), lambda a, b: a + b)
        spans = F.zip_with(starts, parts, lambda start, x: F.when(x["match"].isNotNull(), F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), (start + x["match"]).alias("end"))))
        return F.filter(spans, lambda x: x.isNotNull()).cast(SPANS)

    marked = F.regexp_replace(text, F.lit(rule.pattern), F.lit(f"{OPEN}$0{CLOSE}"))
    spans = _once(F.split(marked, OPEN), lambda parts: F.when(F.size(parts) > 1, _once(F.transform(parts, measure), place)).otherwise(none))
    return F.when(text.contains(rule.hint), spans).otherwise(none) if rule.hint else spans


def find_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans of a text by start, then by the order of the rules; ``kind`` is a rule's place in ``rules``."""
    plain = F.translate(F.coalesce(text, F.lit("")), OPEN + CLOSE, "\x03\x03")
    return F.array_sort(F.concat(*(_matches(plain, rule, k) for k, rule in enumerate(rules))))


def scan_new_blobs(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob, rules_version, spans`` for each distinct text of ``docs (text, ...)`` that the ledger does not hold.

    ``ledger`` is the union of earlier results. Null and empty texts are one blob without spans.
    """
    version = rules_version(rules)
    text = F.coalesce("text", F.lit(""))
    blobs = docs.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules_version") == version).select("blob"), "blob", "left_anti")
    return blobs.dropDuplicates(["blob"]).select("blob", F.lit(version).alias("rules_version"), find_spans(F.col("text"), rules).alias("spans"))


def scan_into_ledger(docs: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the texts of ``docs (text, ...)`` that the ledger stored in ``ledger_dir`` lacks, add them to it, and return it.

    The folder is made by the first scan. A scan that fails adds nothing, so it can be
    repeated. Only one scan may write at a time; two would add a text that both found new twice.
    """
    spark = docs.sparkSession

    def stored() -> DataFrame:
        # Versions look like numbers at times; the schema keeps them text.
        return spark.read.schema(f"blob string, spans {SPANS}, rules_version string").parquet(ledger_dir)

    try:
        known = stored()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None
    scan_new_blobs(docs, known, rules).write.mode("append").partitionBy("rules_version").parquet(ledger_dir)
    return stored()


def add_findings(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``docs (text, ...)`` with the ``spans`` of its text; a column ``spans`` that it has already is replaced."""
    found = ledger.where((F.col("rules_version") == rules_version(rules)) & (F.size("spans") > 0)).select("blob", "spans")
    docs = docs.drop("spans", "blob").withColumn("blob", F.sha2(F.coalesce("text", F.lit("")), 256))
    return docs.join(found, "blob", "left").drop("blob").withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))


def mask_spans(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``mask``."""
    def between(pieces: Column, start: Column, end: Column) -> Column:
        """The text from ``start`` to ``end``, read only from the pieces that hold it."""
        def part(k: Column) -> Column:
            first = F.greatest(start - k * PIECE, F.lit(0))
            return F.substring(F.get(pieces, k), first + 1, end - k * PIECE - first)

        touched = F.sequence(F.floor(start / PIECE).cast("int"), F.floor((end - 1) / PIECE).cast("int"))
        return F.when(end > start, F.array_join(F.transform(touched, part), "")).otherwise("")

    def join(x: Column) -> Column:
        pieces, ends = x["pieces"], F.transform(x["spans"], lambda s: s["end"])
        kept = F.zip_with(x["spans"], _before(ends, F.greatest), lambda s, at: F.when(
            s["start"] >= at, F.concat(between(pieces, at, s["start"]), F.lit(mask))).otherwise(""))
        return F.concat(F.array_join(kept, ""), between(pieces, F.array_max(ends), F.size(pieces) * PIECE))

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _once(F.struct(pieces.alias("pieces"), spans.alias("spans")), join)).otherwise(text)


def span_list(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    names = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
