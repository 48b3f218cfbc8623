"""Quality rules whose thresholds adapt to each language and source.

Every text is measured: words, symbols, repeated lines and repeated passages.
A log-bucketed histogram per language, source and measure then serves as a
quantile sketch: it bounds the relative error of a quantile, merges by adding
counts, and does not depend on how rows are partitioned. A text fails when a
measure lies far above the upper quartile, or far below the lower one, of
texts of its own language and source. Groups with few texts merge their
sketches into the sketch of their language, and rare languages into that of
all texts.

All steps are built-in column functions. Only measures and counts are shuffled,
never texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.session import ensure_checkpoint_dir

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words in a passage that counts as repeated when it occurs again.
PASSAGE = 8


@dataclass(frozen=True)
class Rule:
    """One adaptive rule: fail beyond ``reach`` spreads outside the quartiles of the measure.

    ``least_spread`` is the smallest spread (distance between quartiles, as a
    ratio) that a group is taken to have, so that uniform groups do not reject
    ordinary texts.
    """

    measure: str
    above: bool
    reach: float
    least_spread: float


#: Measures are positive; spreads are ratios, so the rules hold at any scale.
RULES = (
    Rule("symbol_rate", True, 3.0, 2.0),
    Rule("word_length", True, 4.0, 1.25),
    Rule("word_length", False, 4.0, 1.25),
)
#: Ratio between neighbouring buckets of the sketches.
_GROWTH = 1.02


def _fresh(df: DataFrame, name: str) -> str:
    while name.lower() in {c.lower() for c in df.columns}:
        name = "_" + name
    return name


def text_measures(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text column by its measures; a null text has no words.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with
    a word that equal an earlier line) and ``n_repeat_words`` (words inside
    passages of eight words that occur twice or more). Words are runs of
    characters other than ASCII white space. Passages are compared by 64-bit
    hashes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = F.trim(F.translate(text, SPACES, " " * len(SPACES)))
    has_word = lambda line: F.trim(F.translate(line, SPACES, " " * len(SPACES))) != ""
    step = df.withColumns({
        "_words": F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " +")),
        "_lines": F.filter(F.split(text, "\n"), has_word),
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
    }).drop(text_col)
    step = step.select(
        *[c for c in step.columns if c not in ("_words", "_lines")],
        F.size("_words").cast("bigint").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    width = 1
    while width < PASSAGE:  # hashes of 2, 4 and 8 words from those of half as many
        step = step.withColumn("_hashes", F.zip_with(
            "_hashes", F.slice("_hashes", width + 1, F.size("_hashes")), lambda a, b: F.xxhash64(a, b)))
        width *= 2
    step = step.withColumn("_hashes", F.slice("_hashes", 1, F.greatest(F.col("n_words").cast("int") - PASSAGE + 1, F.lit(0))))
    placed = F.sort_array(F.arrays_zip(F.col("_hashes").alias("h"), F.sequence(F.lit(1), F.size("_hashes")).alias("at")))
    step = step.withColumn("_placed", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), placed))
    twins = F.zip_with("_placed", F.slice("_placed", 2, F.size("_placed")),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")))
    step = step.withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(F.transform(twins, lambda x: F.coalesce(x, F.array().cast("array<int>")))))))
    covered = F.zip_with("_starts", F.slice("_starts", 2, F.size("_starts")),
                         lambda a, b: F.least(F.coalesce(b - a, F.lit(PASSAGE)), F.lit(PASSAGE)))
    total = F.coalesce(F.aggregate(covered, F.lit(0).cast("bigint"), lambda x, y: x + y), F.lit(0).cast("bigint"))
    return step.withColumn("n_repeat_words", total).drop("_hashes", "_placed", "_starts")


def fixed_failure() -> Column:
    """Cut-offs that hold for every text: fewer than 20 words, or over 30 % of the words in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _rates() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"symbol_rate": (F.col("n_symbols") + 1) / (words + 20), "word_length": (F.col("word_chars") + 1) / words}


def group_limits(measures: DataFrame, lang_col: str, source_col: str, least_texts: int = 200) -> DataFrame:
    """Lower and upper limit of each rule for every language and source.

    A group's quartiles come from its own sketch if it has ``least_texts``
    texts, else from its language's, else from that of all texts.
    """
    rates = _rates()
    bucket = lambda value: F.floor(F.log(value) / F.log(F.lit(_GROWTH))).cast("int")
    entries = F.array(*[F.struct(F.lit(name).alias("measure"), bucket(value).alias("bucket")) for name, value in rates.items()])
    counts = (measures.select(F.col(lang_col).alias("_lang"), F.col(source_col).alias("_source"), F.inline(entries))
              .groupBy("_lang", "_source", "measure", "bucket").agg(F.count(F.lit(1)).alias("n")))

    def quartiles(sketch: DataFrame, keys: list[str], level: str) -> DataFrame:
        order = Window.partitionBy(*keys, "measure").orderBy("bucket")
        running = sketch.withColumns({
            "_upto": F.sum("n").over(order), "_all": F.sum("n").over(Window.partitionBy(*keys, "measure"))})
        low, high = (F.min(F.when(F.col("_upto") >= share * F.col("_all"), F.col("bucket"))) for share in (0.25, 0.75))
        return running.groupBy(*keys, "measure").agg(
            F.struct(F.max("_all").alias("texts"), low.alias("low"), high.alias("high")).alias(level))

    by_language = counts.groupBy("_lang", "measure", "bucket").agg(F.sum("n").alias("n"))
    overall = by_language.groupBy("measure", "bucket").agg(F.sum("n").alias("n"))
    joined = quartiles(counts, ["_lang", "_source"], "own").alias("g").join(
        quartiles(by_language, ["_lang"], "of_lang").alias("l"),
        F.col("g._lang").eqNullSafe(F.col("l._lang")) & (F.col("g.measure") == F.col("l.measure"))).join(
        quartiles(overall, [], "of_all").alias("a"), F.col("g.measure") == F.col("a.measure"))
    used = joined.select("g._lang", "g._source", "g.measure", F.when(F.col("own.texts") >= least_texts, F.col("own"))
                         .when(F.col("of_lang.texts") >= least_texts, F.col("of_lang")).otherwise(F.col("of_all")).alias("q"))
    limits = []
    for number, rule in enumerate(RULES):
        spread = F.greatest(F.col("q.high") - F.col("q.low") + 1, F.log(F.lit(rule.least_spread)) / F.log(F.lit(_GROWTH)))
        edge = F.col("q.high") + 1 + rule.reach * spread if rule.above else F.col("q.low") - rule.reach * spread
        limits.append(F.max(F.when(F.col("measure") == rule.measure, F.pow(F.lit(_GROWTH), edge))).alias(f"_limit{number}"))
    return used.groupBy("_lang", "_source").agg(*limits)


def judge_quality(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", least_texts: int = 200) -> DataFrame:
    """One row per document: its id, measures, ``base_failed`` and ``kept``.

    A document is kept when it passes the fixed cut-offs and every adaptive
    rule. Null languages and sources form groups of their own; rows with null
    or repeated ids are judged like any other. An empty table gives no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    measures = text_measures(documents.select(
        F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"), F.col(lang_col).alias("_l"), F.col(source_col).alias("_s")),
        "_text").checkpoint()
    limits = group_limits(measures, "_l", "_s", least_texts)
    joined = measures.join(limits, F.col("_l").eqNullSafe(F.col("_lang")) & F.col("_s").eqNullSafe(F.col("_source")), "left")
    rates, outside = _rates(), F.lit(False)
    for number, rule in enumerate(RULES):
        value, limit = rates[rule.measure], F.col(f"_limit{number}")
        outside = outside | F.coalesce(value > limit if rule.above else value < limit, F.lit(False))
    return joined.select(
        F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fixed_failure().alias("base_failed"), (~fixed_failure() & ~outside).alias("kept"))
