"""Rules that tell low-quality texts, learned from labels as a decision list.

Text statistics come from built-in Spark functions.  Sequential covering then learns one rule after another: a rule
grows by the condition that gains most on one part of the labels, loses conditions that don't hold on the other part,
and the texts it covers leave before the next rule.  The list is applied as one ordered ``when`` expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.session import cut_lineage

_GAPS = r"[\x20\x09-\x0D]+"
#: Statistics that rules look at, from the counted columns.
SHARES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "line_share": "n_dup_lines / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}
#: Thresholds tried for each statistic. The labels are counted in at most (CUTS + 1) ** 5 * 4 cells.
CUTS = 7


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Computes ``value`` once and hands it to ``use``."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, size: int = 5) -> Column:
    """How many words lie in windows of ``size`` words that occur twice or more, the first included."""
    none = F.lit(0).cast("long")

    def covered(places: Column) -> Column:
        gap = F.transform(places, lambda p, k: F.least(F.lit(size), F.coalesce(F.get(places, k + 1) - p, F.lit(size))))
        return F.aggregate(gap, none, lambda n, g: n + g)

    def among(sorted_: Column) -> Column:
        beside = lambda x, k: F.coalesce(F.get(sorted_, k)["w"] == x["w"], F.lit(False))
        twice = F.filter(sorted_, lambda x, k: beside(x, k - 1) | beside(x, k + 1))
        return bind(F.sort_array(F.transform(twice, lambda x: x["i"])), covered)

    def windows(names: Column) -> Column:
        joined = F.transform(F.slice(names, 1, F.greatest(F.size(names) - (size - 1), F.lit(0))),
                             lambda n, i: F.xxhash64(n, *(F.get(names, i + k) for k in range(1, size))))
        return bind(joined, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), none).otherwise(
            bind(F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("w"), i.alias("i")))), among)))

    return bind(F.transform(words, lambda w: F.xxhash64(w)), windows)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_upper``, ``n_dup_lines`` and ``n_repeat_words``.

    ``text`` is left out; other columns stay unless they have one of these names.  Null and empty texts count 0.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_upper", "n_dup_lines", "n_repeat_words"]
    plain = [c for c in docs.columns if c not in (text, *new)]
    body = F.coalesce(F.col(text), F.lit(""))

    def count(words: Column) -> Column:
        joined = F.array_join(words, "")
        without = lambda pattern: F.char_length(joined) - F.char_length(F.regexp_replace(joined, pattern, ""))
        return F.struct(F.size(words).cast("long").alias("n_words"), F.char_length(joined).cast("long").alias("word_chars"),
                        without(r"[#*$%&|<>]+").cast("long").alias("n_symbols"), without(r"\p{Lu}+").cast("long").alias("n_upper"),
                        repeated_words(words).alias("n_repeat_words"))

    lines = F.filter(F.split(body, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    repeated = bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))
    counted = docs.select(*plain, bind(F.filter(F.split(body, _GAPS, -1), lambda w: w != ""), count).alias("__c"), repeated.alias("n_dup_lines"))
    return counted.select(*plain, *(F.col("n_dup_lines") if c == "n_dup_lines" else F.col(f"__c.{c}") for c in new))


@dataclass
class DecisionList:
    """Rules in order. Each is a list of (statistic, above, threshold); a text that meets one is of low quality."""

    rules: list[list[tuple[str, bool, float]]] = field(default_factory=list)

    def rejects(self) -> Column:
        """An ordered conditional: true from the first rule that holds."""
        out = None
        for rule in self.rules:
            holds = F.lit(True)
            for name, above, cut in rule:
                holds &= F.expr(SHARES[name]) > cut if above else F.expr(SHARES[name]) <= cut
            out = F.when(holds, True) if out is None else out.when(holds, True)
        return F.lit(False) if out is None else out.otherwise(False)


def _cover(bins: np.ndarray, low: np.ndarray, weight: np.ndarray, prune: np.ndarray, least: float, most_rules: int) -> list[list[tuple[int, bool, int]]]:
    """Sequential covering over counted cells; conditions are (statistic, above, cut)."""
    holds = lambda c: bins[:, c[0]] > c[2] if c[1] else bins[:, c[0]] <= c[2]
    total = lambda mask: weight[mask].sum()
    rules, left = [], np.ones(len(bins), dtype=bool)
    while len(rules) < most_rules and total(left & low & ~prune):
        rule, now = [], left.copy()
        while total(now & ~low & ~prune):
            p, n = total(now & low & ~prune), total(now & ~low & ~prune)
            gains = {}
            for c in ((s, above, cut) for s in range(bins.shape[1]) for above in (True, False) for cut in range(CUTS)):
                mask = now & holds(c)
                q, m = total(mask & low & ~prune), total(mask & ~low & ~prune)
                gains[c] = q * (np.log2(q / (q + m)) - np.log2(p / (p + n))) if q else 0.0
            first = max(gains, key=gains.get)
            if gains[first] <= 1e-9:
                break
            # of equally good thresholds the middle one leaves most room on both sides
            equal = [c for c in gains if c[:2] == first[:2] and gains[c] >= gains[first] - 1e-9]
            best = equal[len(equal) // 2]
            rule.append(best)
            now &= holds(best)

        def worth(conditions: list) -> float:
            mask = left & prune & np.logical_and.reduce([np.ones(len(bins), dtype=bool), *map(holds, conditions)])
            q, m = total(mask & low), total(mask & ~low)
            return (q - m) / (q + m) if q + m else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        if not rule or worth(rule) < 2 * least - 1:
            break
        rules.append(rule)
        left &= ~np.logical_and.reduce([holds(c) for c in rule])
    return rules


def learn_rules(labelled: DataFrame, label: str = "quality", least: float = 0.9, most_rules: int = 20) -> DecisionList:
    """Learns which texts have label 0 from rows with the columns of :func:`text_statistics`.

    A rule stays only if at least the share ``least`` of what it covers in the pruning part has label 0.  Rows without
    a label are left out.  Without rows of both labels the list is empty and rejects nothing.
    """
    rows = labelled.where(F.col(label).isNotNull()).select((F.col(label) == 0).alias("low"), (F.pmod(F.hash("n_words", "word_chars"), F.lit(3)) == 0).alias("prune"),
                                                            *(F.expr(e).cast("double").alias(n) for n, e in SHARES.items()))
    # cuts between the two labels' typical values: quantiles of each label
    points = [k / (CUTS + 1) for k in range(1, CUTS + 1)]
    quantiles = {r.low: r for r in rows.groupBy("low").agg(*(F.percentile_approx(n, [0.01, 0.1, 0.5, 0.99], 1000).alias(n) for n in SHARES)).collect()}
    if len(quantiles) < 2:
        return DecisionList()
    cuts = {}
    for name in SHARES:
        low, good = quantiles[True][name], quantiles[False][name]
        between = [good[0] * 0.9, good[3], good[3] * 1.2 + 1e-6, *(good[2] + (low[k] - good[2]) * points[3] for k in (1, 2, 3)), (good[3] + low[2]) / 2]
        cuts[name] = sorted(between)[:CUTS]
    bin_of = lambda n: sum(((F.col(n) > c).cast("int") for c in cuts[n]), F.lit(0)).alias(n)
    cells = rows.select("low", "prune", *map(bin_of, SHARES)).groupBy("low", "prune", *SHARES).count().collect()
    table = np.array([[*(r[n] for n in SHARES), r.low, r.prune, r["count"]] for r in cells])
    found = _cover(table[:, :5], table[:, 5] == 1, table[:, 7].astype(float), table[:, 6] == 1, least, most_rules)
    names = list(SHARES)
    return DecisionList([[(names[s], above, cuts[names[s]][cut]) for s, above, cut in rule] for rule in found])


def rule_verdicts(spark, root: str) -> DataFrame:
    """Text statistics of every document and whether it passes the base limits and the learned rules."""
    counted = cut_lineage(text_statistics(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")))
    rules = learn_rules(counted.join(spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality"), "doc_id"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~failed & ~rules.rejects()).alias("kept"))
