"""Quality rules whose cutoffs are chosen under a guaranteed false rejection rate.

Each rule measures one defect of a text; a document is rejected where a measure
reaches the cutoff of its stratum. Cutoffs come from labelled documents, in two
halves. On one half, each rule takes the cutoff that removes most bad documents,
where a lost good document weighs as much as ``CLEAN_WEIGHT`` bad ones; a rule that
gains nothing is left out. On the other half, the rules come into force one after
the other, the most useful first, as long as the exact binomial (Clopper-Pearson)
test shows that all rules in force together reject less than ``max_false_rejection``
of the good documents of the stratum. The error level is divided by the number of
strata (Bonferroni); within one, testing in a fixed order up to the first failure
needs no further correction. Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm.storage import stored
from tablelearn.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

MAX_FALSE_REJECTION = 0.03
ERROR_LEVEL = 0.05
CLEAN_WEIGHT = 100

#: Measures by rule, each with the cutoffs that are tested.
RULES: dict[str, tuple[str, list[float]]] = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", [0.01, 0.02, 0.04, 0.08, 0.12, 0.2, 0.3]),
    "repeats": ("n_repeat_words / greatest(n_words, 1)", [0.1, 0.15, 0.2, 0.3, 0.4]),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", [0.1, 0.2, 0.3, 0.4, 0.5, 0.7]),
    "capitals": ("n_capitals / greatest(word_chars, 1)", [0.1, 0.15, 0.2, 0.3, 0.5, 0.7]),
    "exclamations": ("n_exclamations / greatest(n_words, 1)", [0.1, 0.2, 0.4, 0.8, 1.5]),
    "separators": ("n_separators / greatest(n_words, 1)", [0.05, 0.1, 0.2, 0.3, 0.4]),
    "long_words": ("word_chars / greatest(n_words, 1)", [9, 10, 12, 15, 20, 30]),
}

_WORD = r"[^\\x20\\x09-\\x0D]+"


def _bound(value: str, name: str, body: str) -> str:
    """SQL for ``body`` with ``name`` bound to ``value``, which is evaluated once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_words_sql(words: str) -> str:
    """SQL that counts the words in 3-word windows found twice or more in the text.

    A window is one number: its hash with the low part replaced by its position.
    Sorted, equal windows are neighbours; their positions, in order, then tell
    how many words they cover.
    """
    n = f"size({words})"
    base = "(k - pmod(k, n))"
    window = f"shiftright(xxhash64({words}[i], {words}[i + 1], {words}[i + 2]), 1)"
    key = _bound(window, "h", "h - pmod(h, n) + i")
    keys = f"sort_array(transform(sequence(0, {n} - 3), i -> {key}))"
    again = (
        f"filter(s, (k, j) -> (j > 0 and {base} = {base.replace('k', 's[j - 1]')})"
        f" or (j < size(s) - 1 and {base} = {base.replace('k', 's[j + 1]')}))"
    )
    places = f"sort_array(transform({_bound(keys, 's', again)}, k -> pmod(k, n)))"
    covered = (
        "aggregate(p, named_struct('last', -3L, 'words', 0L),"
        " (a, x) -> named_struct('last', x, 'words', a.words + least(3L, x - a.last)), a -> a.words)"
    )
    return f"case when {n} < 4 then 0L else {_bound(f'cast({n} as bigint)', 'n', _bound(places, 'p', covered))} end"


def text_measures(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts that the rules use, for each document: doc_id, the columns ``keep``, and counts.

    A null text has no words and all counts 0. n_dup_lines counts lines with a
    word that equal an earlier line; n_repeat_words the words in 3-word windows
    found at least twice, the first included.
    """
    words = f"regexp_extract_all(t, '{_WORD}', 0)"
    lines = "filter(split(t, '\\n', -1), x -> x rlike '[^\\\\x20\\\\x09-\\\\x0D]')"
    line_counts = _bound(lines, "l", "named_struct('n', size(l), 'again', size(l) - size(array_distinct(l)))")
    word_counts = _bound(
        words, "w",
        "named_struct('n', size(w), 'chars', length(array_join(w, '')), 'again', " + _repeated_words_sql("w") + ")",
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *keep, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("t"))
    counted = texts.select(
        "doc_id", *keep,
        F.expr(word_counts).alias("w"),
        F.expr(line_counts).alias("l"),
        F.regexp_count("t", F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count("t", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count("t", F.lit("!")).alias("n_exclamations"),
        F.regexp_count("t", F.lit(r"\|")).alias("n_separators"),
    )
    return counted.selectExpr(
        "doc_id", *keep,
        "cast(w.n as bigint) n_words", "cast(w.chars as bigint) word_chars", "cast(n_symbols as bigint) n_symbols",
        "cast(l.again as bigint) n_dup_lines", "cast(w.again as bigint) n_repeat_words", "cast(l.n as bigint) n_lines",
        "cast(n_capitals as bigint) n_capitals", "cast(n_exclamations as bigint) n_exclamations", "cast(n_separators as bigint) n_separators",
    )


def _log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x >= 1, by Stirling's series at x + 9."""
    y = x + 9
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    for k in range(9):
        series = series - F.log(x + k)
    return series


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """Probability of at most ``k`` events in ``n`` trials of the given rate.

    Where k is at or above the expected number, 1.0 stands for a tail of about
    a half or more. Terms too small to change the sum are left out.
    """
    k, n = k.cast("double"), n.cast("double")
    largest = F.exp(
        _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * math.log(rate) + (n - k) * math.log1p(-rate)
    )
    steps = F.least(k, F.ceil(12 * F.sqrt(n * rate)) + 60).cast("int")
    total = F.aggregate(
        F.sequence(F.lit(0), steps),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda a, i: F.struct(
            (a["term"] * (k - i) * (1 - rate) / ((n - k + i + 1) * rate)).alias("term"), (a["sum"] + a["term"]).alias("sum")
        ),
        lambda a: a["sum"],
    )
    return F.when(k >= n * rate, 1.0).otherwise(F.least(F.lit(1.0), largest * total))


_BASE_FAILED = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"


def _with_broken_rule(measures: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``broken``: the smallest place of a rule that the document breaks, null if it breaks none.

    ``rules`` has stratum, rule, cutoff and place: a row for each stratum and rule at most.
    """
    limits = rules.groupBy(F.col("stratum").alias("of")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", F.struct("cutoff", "place")))).alias("limits"))
    places = [f"if({measure} >= try_element_at(limits, '{name}').cutoff, try_element_at(limits, '{name}').place, null)" for name, (measure, _) in RULES.items()]
    return measures.join(limits, F.col("stratum").eqNullSafe(F.col("of")), "left").withColumn("broken", F.expr(f"array_min(array({', '.join(places)}))"))


def _best_cutoffs(seen: DataFrame) -> DataFrame:
    """(stratum, rule, cutoff, place) of the rules that gain something, the most useful first."""
    reached = [
        f"struct('{name}' as rule, size(filter(array({', '.join(f'{float(c)}D' for c in cuts)}), c -> {measure} >= c)) as reached)"
        for name, (measure, cuts) in RULES.items()
    ]
    counts = (
        seen.selectExpr("stratum", "quality", f"inline(array({', '.join(reached)}))").groupBy("stratum", "rule", "reached")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    )
    # From here on there is a row for each stratum, rule and cutoff at most.
    cutoffs = F.create_map(*[x for name, (_, cuts) in RULES.items() for x in (F.lit(name), F.array(*[F.lit(float(c)) for c in cuts]))])
    gains = (
        counts.groupBy("stratum", "rule").agg(F.collect_list(F.struct("reached", "good", "bad")).alias("bins"))
        .select("stratum", "rule", "bins", F.posexplode(F.element_at(cutoffs, F.col("rule"))).alias("at", "cutoff"))
        .withColumn("gain", F.expr(f"aggregate(bins, 0L, (a, b) -> a + if(b.reached > at, b.bad - {CLEAN_WEIGHT} * b.good, 0L))"))
        .where("gain > 0")
    )
    best = Window.partitionBy("stratum", "rule").orderBy(F.desc("gain"), F.desc("cutoff"))
    useful = Window.partitionBy("stratum").orderBy(F.desc("gain"), "rule")
    return gains.withColumn("n", F.row_number().over(best)).where("n = 1").select("stratum", "rule", "cutoff", F.row_number().over(useful).alias("place"))


def choose_cutoffs(
    measures: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, error_level: float = ERROR_LEVEL,
) -> DataFrame:
    """(stratum, rule, cutoff, place) of the rules that are in force.

    ``measures`` has the counts of :func:`text_measures` and a column stratum. Labels
    with a null, or with a quality other than 0 and 1, count for nothing, and neither
    do documents that the base rule rejects. A stratum with too few labelled documents
    to show the limit gets no rule.
    """
    labels = labels.selectExpr("cast(doc_id as bigint) doc_id", "cast(quality as int) quality").where("quality in (0, 1)")
    seen = measures.where(f"not ({_BASE_FAILED})").join(labels, "doc_id").withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)))
    rules = stored(_best_cutoffs(seen.where("half = 0")), "rules")
    strata = max(1, rules.select("stratum").distinct().count())

    # Good documents of the other half by the first rule that rejects them.
    first = _with_broken_rule(seen.where("half = 1 and quality = 1"), rules).groupBy("stratum", "broken").count()
    good = first.groupBy(F.col("stratum").alias("of")).agg(
        F.sum("count").alias("n"), F.collect_list(F.struct("broken", "count")).alias("bins"))
    tested = rules.join(good, F.col("stratum").eqNullSafe(F.col("of"))).withColumn(
        "lost", F.expr("aggregate(bins, 0L, (a, b) -> a + if(coalesce(b.broken <= place, false), b.count, 0L))"))
    # The documents lost can only grow with the place, so those that pass are the first ones.
    return tested.where(binomial_tail(F.col("lost"), F.col("n"), max_false_rejection) <= error_level / strata).select("stratum", "rule", "cutoff", "place")


def judge_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", examples: DataFrame | None = None) -> DataFrame:
    """Counts and verdict for each document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (too few words, or mostly repeated ones) and kept. ``docs``
    needs doc_id, text and the stratum column, where null is a stratum too.
    ``examples`` has the labelled documents, by default ``docs``. Where ``docs``
    were filtered before, give the unfiltered ones: without their bad documents
    no cutoff shows a gain.
    """

    def measured(texts: DataFrame) -> DataFrame:
        return stored(text_measures(texts.withColumn("stratum", F.col(stratum).cast("string")), "stratum"), "measures")

    measures = measured(docs)
    if examples is not None:
        examples = measured(examples.join(labels.select(F.col("doc_id").alias("labelled")), F.col("doc_id") == F.col("labelled"), "left_semi"))
    rules = choose_cutoffs(measures if examples is None else examples, labels)
    return _with_broken_rule(measures, rules).selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        f"({_BASE_FAILED}) base_failed", f"not ({_BASE_FAILED}) and broken is null kept",
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every row of ``documents``."""
    return judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def keep_clean_documents(docs: DataFrame, labels: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """The documents that the rules keep, with all their columns; cutoffs are learned from ``examples``."""
    return docs.join(judge_documents(docs, labels, examples=examples).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
