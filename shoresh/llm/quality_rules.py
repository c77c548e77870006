"""Text statistics in plain Spark expressions, and a decision list learned from labelled documents.

The statistics need no shuffle: each row's are computed from its own text. The decision list is
learned by sequential covering. Each rule is a conjunction of thresholds that is grown on one
part of the labelled documents, pruned on another, and kept only if it is precise there; the
documents it covers are then set aside. The rules become one ordered Spark ``CASE`` expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoresh.llm.tables import free_name
from shoresh.sources.tables import read_table

#: Labelled documents that the rules are learned from: those whose ids come first by hash.
LABELLED = 8_000
#: A rule stays if this share of what it rejects, in the part it was not grown on, is bad.
PRECISION = 0.95
#: Most conditions in a rule, most rules, and cut points tried for each measure.
CONDITIONS, RULES, CUTS = 3, 12, 24
#: Fewest documents that a rule must cover in the part it is grown on.
COVER = 5

SPACE = r"[\x20\x09-\x0D]+"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    cut: float

    def holds(self, row: dict[str, float]) -> bool:
        return row[self.measure] > self.cut if self.above else row[self.measure] <= self.cut


def with_statistics(docs: DataFrame, name: str) -> DataFrame:
    """Add a struct column ``name`` with the ``STATISTICS`` of ``text``; a null text has no words.

    Windows of five words are compared by 64-bit hashes. Only texts with a repeated window sort
    theirs to find the words that the repeated ones cover.
    """
    steps = [free_name(docs, f"{name}_{step}") for step in ("lines", "hashes", "windows", "sorted", "twice")]
    lines, hashes, windows, ordered, twice = steps
    text = F.coalesce("text", F.lit(""))
    n = F.size(hashes)
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    return (
        docs.withColumn(lines, F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn(lines, F.size(lines) - F.size(F.array_distinct(lines)))
        .withColumn(hashes, F.transform(F.filter(F.split(text, SPACE, -1), lambda word: word != ""),
                                        lambda word: F.xxhash64(word)))
        .withColumn(windows, F.when(n >= 5, F.transform(
            F.slice(hashes, 1, F.greatest(n - 4, F.lit(0))),
            lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, 5)]))).otherwise(F.array().cast("array<bigint>")))
        .withColumn(hashes, n)
        .withColumn(ordered, F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).otherwise(none))
        .drop(windows)
        .withColumn(twice, F.sort_array(F.transform(F.filter(
            F.transform(ordered, lambda x, i: F.when(
                F.coalesce(F.get(ordered, i + 1)["h"] == x["h"], F.lit(False)) | ((i > 0) & (F.get(ordered, F.greatest(i - 1, F.lit(0)))["h"] == x["h"])),
                x["i"])), lambda at: at.isNotNull()), lambda at: at)))
        # Taken out of a list of one, so that the optimizer repeats none of this in later filters.
        .withColumn(name, F.explode(F.array(F.struct(
            F.col(hashes).cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            F.col(lines).cast("long").alias("n_dup_lines"),
            # Every repeated window covers five words, less those that the next one covers too.
            F.aggregate(F.transform(twice, lambda at, i: F.least(F.lit(5), F.coalesce(F.get(twice, i + 1) - at, F.lit(5)))),
                        F.lit(0), lambda total, more: total + more).cast("long").alias("n_repeat_words")))))
        .drop(*steps))


def base_failed(s: Column) -> Column:
    """Too few words, or over a fifth of them in repeated five-word windows."""
    return (s["n_words"] < 10) | (100 * s["n_repeat_words"] > 20 * s["n_words"])


def measures(s: Column) -> dict[str, Column]:
    """What rules may test: shares and means, so that a document's length alone decides little."""
    words = F.greatest(s["n_words"], F.lit(1))
    return {"symbols_per_word": s["n_symbols"] / words, "chars_per_word": s["word_chars"] / words,
            "dup_lines_per_word": s["n_dup_lines"] / words, "repeat_share": s["n_repeat_words"] / words,
            "n_words": s["n_words"].cast("double")}


def grow(rows: list[tuple[dict, bool]], names: list[str]) -> list[Condition]:
    """Add the condition that raises the share of bad documents most, until all covered are bad."""
    rule: list[Condition] = []
    while len(rule) < CONDITIONS and any(not bad for _, bad in rows):
        best = None
        for name in names:
            values = sorted({row[name] for row, _ in rows})
            # Halfway between neighbours, so that a rule keeps its distance from both sides.
            for cut in [(a + b) / 2 for a, b in zip(values, values[1:])][::max(1, len(values) // CUTS)]:
                for above in (True, False):
                    condition = Condition(name, above, cut)
                    covered = [bad for row, bad in rows if condition.holds(row)]
                    if len(covered) >= COVER and len(covered) < len(rows):
                        # Laplace's estimate of precision, so that tiny pure covers don't win.
                        gain = ((sum(covered) + 1) / (len(covered) + 2), sum(covered))
                        best = max(best, (gain, condition), key=lambda x: x[0]) if best else (gain, condition)
        if not best or best[0][0] <= (sum(bad for _, bad in rows) + 1) / (len(rows) + 2):
            break
        rule.append(best[1])
        rows = [x for x in rows if best[1].holds(x[0])]
    return rule


def worth(rule: list[Condition], rows: list[tuple[dict, bool]]) -> tuple[float, int]:
    """Precision of a rule on ``rows`` and how many bad ones it covers."""
    covered = [bad for row, bad in rows if all(c.holds(row) for c in rule)]
    return (sum(covered) / len(covered) if covered else 0.0), sum(covered)


def learn_rules(rows: list[tuple[dict, bool]], names: list[str]) -> list[list[Condition]]:
    """The decision list for rows of measures with their label (true: bad)."""
    growing, pruning = [x for i, x in enumerate(rows) if i % 3], rows[::3]
    rules: list[list[Condition]] = []
    while len(rules) < RULES and any(bad for _, bad in growing):
        rule = grow(growing, names)
        while len(rule) > 1 and worth(rule[:-1], pruning)[0] >= max(PRECISION, worth(rule, pruning)[0]):
            rule = rule[:-1]
        if not rule or worth(rule, pruning)[0] < PRECISION:
            break
        rules.append(rule)
        growing, pruning = ([x for x in part if not all(c.holds(x[0]) for c in rule)] for part in (growing, pruning))
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, limit: int = LABELLED) -> list[list[Condition]]:
    """Learn when to reject from ``labels`` (doc_id, quality: 1 good, 0 bad).

    The ``limit`` labelled documents whose ids come first by hash are used, whatever the size of
    the tables. Labels that are null, or whose document is missing, are left out. Without bad
    examples there are no rules.
    """
    chosen = (labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("quality")).dropna().distinct()
              .orderBy(F.xxhash64("id"), "id", "quality").limit(limit))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
    named = measures(F.col("s"))
    rows = with_statistics(labelled, "s").where(~base_failed(F.col("s"))).select(
        "doc_id", "quality", *[c.alias(n) for n, c in named.items()]).orderBy(F.xxhash64("doc_id"), "doc_id", "quality").collect()
    return learn_rules([(r.asDict(), r["quality"] == 0) for r in rows], list(named))


def verdict(s: Column, rules: list[list[Condition]]) -> Column:
    """False for what the base test or the first matching rule rejects, true for the rest."""
    named = measures(s)
    decision = F.when(base_failed(s), F.lit(False))
    for rule in rules:
        test = F.lit(True)
        for c in rule:
            test &= named[c.measure] > c.cut if c.above else named[c.measure] <= c.cut
        decision = decision.when(test, F.lit(False))
    return decision.otherwise(F.lit(True))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its statistics, base_failed and kept.

    A null or empty text has no words, so it fails the base test. Repeated rows are judged each;
    other columns are ignored.
    """
    rules = fit_rules(docs, labels)
    s = F.col("s")
    return with_statistics(docs.select("doc_id", "text"), "s").select(
        F.col("doc_id").cast("long").alias("doc_id"), *[s[n].alias(n) for n in STATISTICS],
        base_failed(s).alias("base_failed"), verdict(s, rules).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, with all their columns."""
    name = free_name(docs, "statistics")
    return with_statistics(docs, name).where(verdict(F.col(name), fit_rules(docs, labels))).drop(name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by rules learned from the labelled ones."""
    return judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
