"""Score text quality with a sparse ensemble of rules, compiled to column expressions.

Small decision trees are grown over text statistics of labelled documents.
Every path from a root is a rule: a conjunction of limits on statistics.  A
logistic model with an L1 penalty weighs the rules and drops most of them.
What is left is a sum of CASE expressions that Spark evaluates itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm import text_stats as st

# Labelled documents that the model is fitted on, at most.
TRAIN_ROWS = 8000

TREES = 40
DEPTH = 3
PENALTY = 0.002
STEPS = 400

Rule = tuple[tuple[int, float, bool], ...]  # (statistic, limit, whether above it)


def with_text_statistics(docs: DataFrame, text: str = "text") -> tuple[DataFrame, list[str]]:
    """``docs`` with statistics of whole texts, and their names; a null or blank text has 0 throughout."""
    column = F.coalesce(F.col(text), F.lit(""))
    counts = docs.withColumns({"__words": st.words(column), "__lines": st.filled_lines(column)}).withColumns(
        {
            "__n": F.size("__words"),
            "__distinct": F.size(F.array_distinct("__words")),
            "__lines_n": F.size("__lines"),
            "__repeated": st.repeats(F.col("__lines")),
            "__characters": st.word_characters(column),
            "__upper": st.upper_letters(column),
            "__digits": st.count_of(column, "0123456789"),
            "__stops": st.count_of(column, ".,;:"),
            "__calls": st.count_of(column, "!?"),
            "__symbols": st.count_of(column, "#*$%&|<>@{}[]\\^~_=+/"),
        }
    )

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))

    statistics = {
        "words": F.log1p("__n"),
        "word_length": share("__characters", "__n"),
        "distinct_words": share("__distinct", "__n"),
        "words_a_line": F.log1p(share("__n", "__lines_n")),
        "repeated_lines": share("__repeated", "__lines_n"),
        "upper_case": share("__upper", "__characters"),
        "digits": share("__digits", "__characters"),
        "stops": share("__stops", "__n"),
        "calls": share("__calls", "__n"),
        "symbols": share("__symbols", "__n"),
    }
    named = {f"__stat_{name}": value for name, value in statistics.items()}
    return counts.select(*[F.col(f"`{c}`") for c in docs.columns], *[v.alias(k) for k, v in named.items()]), [*named]


def grow_rules(x: np.ndarray, y: np.ndarray, trees: int, depth: int, seed: int = 0) -> list[Rule]:
    """Paths of trees, each grown on half of the rows with a few statistics tried at each node."""
    rng = np.random.default_rng(seed)
    rules: dict[Rule, None] = {}
    limits = [np.unique(np.quantile(column, np.linspace(0.02, 0.98, 25))) for column in x.T]

    def grow(rows: np.ndarray, path: Rule) -> None:
        if path:
            rules[tuple(sorted(path))] = None
        positive = y[rows].mean() if len(rows) else 0
        if len(path) == depth or len(rows) < 20 or positive in (0, 1):
            return
        best = (0.0, -1, 0.0)
        for k in rng.choice(x.shape[1], max(2, x.shape[1] // 3), replace=False):
            above = x[rows, k][:, None] > limits[k]
            n = above.sum(axis=0)
            ones = (above & (y[rows][:, None] == 1)).sum(axis=0)
            rest, rest_ones = len(rows) - n, y[rows].sum() - ones
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.nan_to_num(ones**2 / n) + np.nan_to_num(rest_ones**2 / rest) - len(rows) * positive**2
            gain[(n < 5) | (rest < 5)] = 0
            if gain.max(initial=0) > best[0]:
                best = (float(gain.max()), int(k), float(limits[k][gain.argmax()]))
        gain, k, limit = best
        if k >= 0:
            above = x[rows, k] > limit
            grow(rows[above], (*path, (k, limit, True)))
            grow(rows[~above], (*path, (k, limit, False)))

    for _ in range(trees):
        grow(rng.choice(len(x), (len(x) + 1) // 2, replace=False), ())
    return list(rules)


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([(x[:, k] > limit) == above for k, limit, above in rule])


def lasso_weights(z: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic model with an L1 penalty, by accelerated proximal gradient."""
    n, k = z.shape
    z = z.astype(np.float32)
    rate = 4 * n / max(1.0, float(np.linalg.norm(z.T @ z, 2) + n))
    weights = momentum = np.zeros(k, np.float32)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = base_momentum = float(np.log(share / (1 - share)))
    t = 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(z @ momentum + base_momentum))) - y
        new_base = base_momentum - rate * float(error.mean())
        new = momentum - rate * (z.T @ error.astype(np.float32)) / n
        new = np.sign(new) * np.maximum(abs(new) - rate * penalty, 0)
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        momentum = new + (last - 1) / t * (new - weights)
        base_momentum = new_base + (last - 1) / t * (new_base - base)
        weights, base = new, new_base
    return base, weights


@dataclass
class RuleEnsemble:
    """Weighted rules over named statistics; ``score`` compiles them to a column."""

    statistics: list[str]
    base: float
    rules: list[tuple[Rule, float]]

    def score(self) -> Column:
        """Estimated probability of label 1."""
        total = F.lit(self.base)
        for rule, weight in self.rules:
            condition = F.lit(True)
            for k, limit, above in rule:
                value = F.col(self.statistics[k])
                condition &= (value > limit) if above else (value <= limit)
            total += F.when(condition, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, statistics: list[str], label: str, rows: int = TRAIN_ROWS) -> RuleEnsemble:
    """Fit on at most ``rows`` rows of statistics with a 0/1 label; without any, every text scores 0.5."""
    found = labelled.select(*statistics, label).limit(rows).toPandas()
    found = found.sort_values([*found.columns])
    x, y = found[statistics].to_numpy(np.float64), found[label].to_numpy(np.float64)
    if not len(y):
        return RuleEnsemble(statistics, 0.0, [])
    rules = grow_rules(x, y, TREES, DEPTH)
    if not rules:
        return RuleEnsemble(statistics, lasso_weights(np.zeros((len(y), 0)), y, PENALTY, 1)[0], [])
    base, weights = lasso_weights(np.stack([holds(r, x) for r in rules], axis=1), y, PENALTY, STEPS)
    return RuleEnsemble(statistics, base, [(r, float(w)) for r, w in zip(rules, weights, strict=True) if w])


def with_quality_score(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    rows: int = TRAIN_ROWS,
    name: str = "score",
) -> DataFrame:
    """``docs`` with the estimated probability that a text's label is 1, from its whole text alone.

    ``labels`` has ``doc_id`` and a 0/1 ``label``; null labels and labels of
    other ids are left out.  The model is fitted on ``rows`` of them, chosen by
    a hash of the id.  Null and empty texts are scored like any other.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("__id"), F.col(label).cast("double").alias("__label"))
        .orderBy(F.xxhash64("__id"), "__id", "__label")
        .limit(rows)
    )
    sample = docs.join(F.broadcast(chosen), F.col(doc_id) == F.col("__id")).select(F.col(text), "__label")
    measured, statistics = with_text_statistics(sample, text)
    model = fit_rules(measured, statistics, "__label", rows)
    scored, _ = with_text_statistics(docs, text)
    return scored.withColumn(name, model.score()).drop(*statistics)
