"""Decision lists learned by sequential covering, applied as Spark conditional expressions.

A list is an ordered set of rules; each rule is a conjunction of threshold
tests and names the rows it rejects.  Learning reads the labelled rows as
counts per feature bin that Spark sums, so the session's driver handles a few
hundred numbers per step however many labelled rows there are.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import checkpoint_root


@dataclass(frozen=True)
class Test:
    """``feature > threshold`` where ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Column]) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejecting rules; what no rule matches is kept."""

    rules: tuple[tuple[Test, ...], ...]

    def rejecting_rule(self, features: Mapping[str, Column]) -> Column:
        """1-based number of the first rule that matches, 0 where none does."""
        verdict = F.lit(0)
        for number, rule in reversed(list(enumerate(self.rules, 1))):
            matched = F.lit(True)
            for test in rule:
                matched = matched & test.holds(features)
            verdict = F.when(matched, F.lit(number)).otherwise(verdict)
        return verdict

    def __str__(self) -> str:
        lines = [f"reject if {' and '.join(map(str, rule))}" for rule in self.rules]
        return "\n".join([*lines, "keep the rest"])


def learn_decision_list(
    labelled: DataFrame,
    features: Mapping[str, Column],
    rejected: Column,
    split_by: Column,
    n_bins: int = 32,
    max_rules: int = 8,
    max_tests: int = 4,
    min_precision: float = 0.9,
    min_support: int = 5,
) -> DecisionList:
    """Learn rules that single out the rows of ``labelled`` where ``rejected`` holds.

    Two thirds of the rows (by the hash of ``split_by``) grow a rule: tests are
    added one by one, each the one with the highest information gain.  The
    last third prunes it: trailing tests go unless they make the rule more
    precise there.  A rule stays if its precision on the pruning rows is at
    least ``min_precision`` and it covers ``min_support`` rejected rows in all;
    the rows it covers then leave the table and the next rule is learned.
    Without labelled rows of both kinds the list is empty and rejects nothing.
    """
    names = list(features)
    checkpoint_root(labelled.sparkSession)
    rows = labelled.select(
        F.coalesce(rejected.cast("boolean"), F.lit(False)).alias("_rejected"),
        (F.pmod(F.xxhash64(split_by), F.lit(3)) == 0).alias("_prunes"),
        *[F.coalesce(features[name].cast("double"), F.lit(0.0)).alias(name) for name in names],
    ).checkpoint()
    shares = F.lit([(i + 0.5) / n_bins for i in range(n_bins)])
    quantiles = rows.groupBy("_rejected").agg(*[F.percentile_approx(name, shares, 1000).alias(name) for name in names]).collect()
    if len(quantiles) < 2:
        return DecisionList(())
    edges = {name: sorted({edge for row in quantiles for edge in row[name]}) for name in names}
    binned = rows.select(
        "_rejected", "_prunes",
        *[_bin(name, edges[name]).alias(name) for name in names],
    ).checkpoint()

    def counts(covered: Column) -> dict[tuple[str, bool, bool], list[int]]:
        """Rows per (feature, prunes, rejected) and bin, of those covered."""
        pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).alias("bin")) for name in names]))
        found = {(name, p, r): [0] * (len(edges[name]) + 1) for name in names for p in (False, True) for r in (False, True)}
        summed = binned.where(covered).select("_prunes", "_rejected", pairs.alias("_pair")).groupBy("_prunes", "_rejected", "_pair").count()
        for row in summed.collect():
            found[row["_pair"]["feature"], row["_prunes"], row["_rejected"]][row["_pair"]["bin"]] = row["count"]
        return found

    rules: list[tuple[Test, ...]] = []
    left = F.lit(True)
    while len(rules) < max_rules:
        tests, covers, seen = [], left, counts(left)
        quality: list[tuple[float, int]] = []
        while len(tests) < max_tests:
            best = _best_test(seen, edges)
            if best is None:
                break
            name, above, k = best
            tests.append(Test(name, above, edges[name][k]))
            covers = covers & (F.col(name) > k if above else F.col(name) <= k)
            hits, misses = (sum(_side(seen[name, True, r], above, k)) for r in (True, False))
            support = hits + sum(_side(seen[name, False, True], above, k))
            quality.append((hits / (hits + misses) if hits else 0.0, support))
            if not sum(_side(seen[name, False, False], above, k)):
                break
            seen = counts(covers)
        if not tests:
            break
        size = max(range(len(tests)), key=lambda i: (quality[i][0], -i)) + 1
        precision, support = quality[size - 1]
        if precision < min_precision or support < min_support:
            break
        rule = tuple(tests[:size])
        rules.append(rule)
        matched = F.lit(True)
        for test in rule:
            k = edges[test.feature].index(test.threshold)
            matched = matched & (F.col(test.feature) > k if test.above else F.col(test.feature) <= k)
        left = left & ~matched
    return _with_margins(DecisionList(tuple(rules)), rows)


def _with_margins(rules: DecisionList, rows: DataFrame) -> DecisionList:
    """Move every threshold to the middle of the gap between the labelled values around it."""
    tests = [test for rule in rules.rules for test in rule]
    if not tests:
        return rules
    around = rows.agg(*[
        F.struct(F.max(F.when(value <= test.threshold, value)), F.min(F.when(value > test.threshold, value)))
        for test in tests for value in [F.col(test.feature)]
    ]).first()
    moved = iter([
        Test(test.feature, test.above, test.threshold if None in gap else sum(gap) / 2) for test, gap in zip(tests, around)
    ])
    return DecisionList(tuple(tuple(next(moved) for _ in rule) for rule in rules.rules))


def _bin(name: str, edges: list[float]) -> Column:
    """How many of the edges lie below the value."""
    return F.size(F.filter(F.lit(edges), lambda edge: edge < F.col(name)))


def _side(bins: list[int], above: bool, k: int) -> list[int]:
    return bins[k + 1:] if above else bins[: k + 1]


def _best_test(seen: Mapping[tuple[str, bool, bool], list[int]], edges: Mapping[str, list[float]]) -> tuple[str, bool, int] | None:
    """The test with the highest gain in information about the growing rows."""
    best, most = None, 0.0
    for name, cuts in edges.items():
        hits, misses = seen[name, False, True], seen[name, False, False]
        if not sum(hits):
            continue
        before = log2(sum(hits) / (sum(hits) + sum(misses)))
        for k in range(len(cuts)):
            for above in (True, False):
                p, n = sum(_side(hits, above, k)), sum(_side(misses, above, k))
                gain = p * (log2(p / (p + n)) - before) if p else 0.0
                if gain > most + 1e-9:
                    best, most = (name, above, k), gain
    return best
