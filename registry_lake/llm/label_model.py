"""Combining the votes of fallible rules without any labels, in built-in functions only.

A row is good or bad, and each rule that does not abstain votes right with one accuracy on good
rows and another on bad ones (Dawid and Skene, 1979). Expectation-maximisation estimates these and
the share of good rows from how the rules agree. It works on the counts of the distinct patterns of
votes, so an iteration costs the same for any number of rows.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# The first guess counts as this share of the rows and so many rows more. It tells the two classes
# apart, and keeps a corpus with one class only from being split in two.
PRIOR_SHARE, PRIOR_ROWS = 0.01, 20

MAX_ITERATIONS = 50
TOLERANCE = 1e-3


@dataclass(frozen=True)
class LabelModel:
    """The share of good rows, and each rule's accuracy on good and on bad rows."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    @classmethod
    def first_guess(cls, n_rules: int) -> "LabelModel":
        """Rules seldom object to a good row, and each notices only some kinds of bad rows."""
        return cls(0.8, (0.98,) * n_rules, (0.3,) * n_rules)

    def posterior(self, votes: Column | str) -> Column:
        """The probability that a row is good, given an array with each rule's vote."""
        accuracies = list(zip(self.on_good, self.on_bad))
        evidence = F.arrays_zip(
            F.lit([log(good / (1 - bad)) for good, bad in accuracies]).alias(
                "approval"
            ),
            F.lit([log((1 - good) / bad) for good, bad in accuracies]).alias(
                "objection"
            ),
        )

        def weigh(vote: Column, rule: Column) -> Column:
            cast = F.when(vote == GOOD, rule.approval).when(vote == BAD, rule.objection)
            return cast.otherwise(0)

        prior = F.lit(log(self.good_share / (1 - self.good_share)))
        log_odds = F.aggregate(
            F.zip_with(votes, evidence, weigh), prior, lambda a, b: a + b
        )
        return 1 / (1 + F.exp(-log_odds))

    def distance(self, other: "LabelModel") -> float:
        """The greatest difference between two models' parameters."""
        mine, theirs = ((x.good_share, *x.on_good, *x.on_bad) for x in (self, other))
        return max(abs(a - b) for a, b in zip(mine, theirs))


def fit_label_model(rows: DataFrame, n_rules: int) -> LabelModel:
    """Estimate the model from the array ``votes`` of all rows; of none, it is the first guess."""
    patterns = materialize(rows.groupBy("votes").agg(F.count("*").alias("n_rows")))
    model = guess = LabelModel.first_guess(n_rules)
    for _ in range(MAX_ITERATIONS):
        previous = model
        model = _m_step(_e_step(patterns, model), guess)
        if model.distance(previous) < TOLERANCE:
            break
    return model


def _e_step(
    patterns: DataFrame, model: LabelModel
) -> dict[tuple[int, int], tuple[float, float]]:
    """Per rule and vote, the expected numbers of good and of bad rows that got it."""
    good = F.col("n_rows") * model.posterior("votes")
    tallies = (
        patterns.select("votes", "n_rows", good.alias("good"))
        .select(F.posexplode("votes").alias("rule", "vote"), "n_rows", "good")
        .groupBy("rule", "vote")
        .agg(F.sum("good"), F.sum(F.col("n_rows") - F.col("good")))
    )
    return {(rule, vote): (good, bad) for rule, vote, good, bad in tallies.collect()}


def _m_step(
    tallies: dict[tuple[int, int], tuple[float, float]], guess: LabelModel
) -> LabelModel:
    of_one_rule = [tally for (rule, _), tally in tallies.items() if rule == 0]
    n_good = sum(good for good, _ in of_one_rule)
    n_bad = sum(bad for _, bad in of_one_rule)
    prior_rows = PRIOR_SHARE * (n_good + n_bad) + PRIOR_ROWS

    def share(part: float, rest: float, prior: float) -> float:
        # Rounded, so that the order in which tasks added up leaves no trace.
        return round((part + prior * prior_rows) / (part + rest + prior_rows), 6)

    on_good, on_bad = [], []
    for rule in range(len(guess.on_good)):
        good_approved, bad_approved = tallies.get((rule, GOOD), (0, 0))
        good_objected, bad_objected = tallies.get((rule, BAD), (0, 0))
        on_good.append(share(good_approved, good_objected, guess.on_good[rule]))
        # No rule is worse than chance: an approval never counts against a row.
        on_bad.append(
            max(share(bad_objected, bad_approved, guess.on_bad[rule]), 1 - on_good[-1])
        )
    return LabelModel(
        share(n_good, n_bad, guess.good_share), tuple(on_good), tuple(on_bad)
    )
