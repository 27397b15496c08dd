"""Regularised baseline predictor: global mean plus member and film biases.

``r_ui ~ mu + b_u + b_i``, fitted by alternating sweeps: every film's bias from
the residuals given the member biases, then every member's bias given the new
film biases, each shrunk towards zero by a damping count. Several models that
each leave out some of the ratings, one per fold for instance, are fitted in the
same passes: a rating is stored once and says by its bits which models leave it out.

The ratings are dealt once by member and kept. As all ratings of a member are
then together, member biases are found without a shuffle, and one pass gives them
and the sums of the next film biases. Only these sums, reduced in each task, are
shuffled, so their number follows the films and the tasks and not the ratings.
Ratings are unique per member and film, so no member has more than there are films.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.operators.lineage import materialize, small_side

# Ratings dealt to one task: more tasks would each send sums for most films.
RATINGS_AT_ONCE = 10_000_000
# Film biases up to this size are sent to all executors; beyond it they are joined by a shuffle.
FILM_BYTES = 200_000_000


@dataclass
class BiasModel:
    """Fitted biases: ``means`` (mu, n), ``items`` (item_id, n, b_i), ``users`` (user_id, n, b_u)."""

    means: DataFrame
    items: DataFrame
    users: DataFrame


def _damping(n: str, total: str, squares: str) -> Column:
    """Noise variance / variance of the true means of the keys (method of moments), from each key's sums.

    The within-key variance is pooled; the between-key variance is the variance of
    the key means less the part the noise explains. Clamped to [1, 1000].
    """
    count = F.nullif(F.col(n), F.lit(0))
    mean = F.col(total) / count
    within = F.sum(F.col(squares) - F.col(total) * mean) / F.greatest(F.sum(n) - F.count(mean), F.lit(1))
    between = F.var_pop(mean) - within * F.avg(F.lit(1.0) / count)
    return F.least(F.greatest(within / F.greatest(between, F.lit(1e-9)), F.lit(1.0)), F.lit(1000.0))


class _Sweeps:
    """The kept ratings and what the sweeps of all models share; model ``j`` has the columns ``n{j}``, ``b{j}`` and so on."""

    def __init__(self, ratings: DataFrame, models: int, item_damping: float | None, user_damping: float | None) -> None:
        self.models = range(models)
        parts = max(ratings.sparkSession.sparkContext.defaultParallelism, -(-ratings.count() // RATINGS_AT_ONCE))
        left_out = F.col("left_out") if "left_out" in ratings.columns else F.lit(0)
        self.rated = ratings.select("user_id", "item_id", "rating", left_out.cast("long").alias("left_out")).repartition(
            parts, "user_id").sortWithinPartitions("user_id").persist(StorageLevel.MEMORY_AND_DISK)
        r = F.col("rating").cast("double")
        self.films = materialize(self.rated.groupBy("item_id").agg(*self._sums([r for _ in self.models])), "bias-films")
        totals = self.films.agg(F.count("*").alias("films"), *[F.sum(f"{c}{j}").alias(f"{c}{j}") for c in "ns" for j in self.models]).first()
        self.n_films = totals.films
        self.counts = [totals[f"n{j}"] or 0 for j in self.models]
        self.mu = [totals[f"s{j}"] / n if n else None for j, n in enumerate(self.counts)]
        self.item_damping = [item_damping] * models if item_damping is not None else self._dampings(self.films)
        self.user_damping = [user_damping] * models if user_damping is not None else self._dampings(
            self.with_films(self.first_biases()).groupBy("user_id").agg(*self._sums([self.residual(j) for j in self.models])))

    def learns(self, j: int) -> Column:
        return F.col("left_out").bitwiseAND(F.lit(1 << j)) == 0

    def residual(self, j: int) -> Column:
        return F.col("rating").cast("double") - F.lit(self.mu[j]).cast("double") - F.col(f"b{j}")

    def _sums(self, values: list[Column]) -> list[Column]:
        """Number, sum and sum of squares of each model's value over the ratings that it learns from."""
        own = [F.when(self.learns(j), v) for j, v in enumerate(values)]
        return [c for j, v in enumerate(own) for c in (
            F.count(v).alias(f"n{j}"), F.coalesce(F.sum(v), F.lit(0.0)).alias(f"s{j}"), F.coalesce(F.sum(v * v), F.lit(0.0)).alias(f"q{j}"))]

    def _dampings(self, per_key: DataFrame) -> list[float]:
        return list(per_key.agg(*[_damping(f"n{j}", f"s{j}", f"q{j}") for j in self.models]).first())

    def _film_biases(self, films: DataFrame, taken: list[Column]) -> DataFrame:
        """Film biases, given the sum of the member biases of each film's ratings."""
        bias = [F.try_divide(F.col(f"s{j}") - F.col(f"n{j}") * F.lit(self.mu[j]).cast("double") - taken[j],
                             F.col(f"n{j}") + F.lit(float(self.item_damping[j]))) for j in self.models]
        return films.select("item_id", *[F.coalesce(b, F.lit(0.0)).alias(f"b{j}") for j, b in enumerate(bias)])

    def first_biases(self) -> DataFrame:
        return self._film_biases(self.films, [F.lit(0.0) for _ in self.models])

    def with_films(self, films: DataFrame) -> DataFrame:
        """The ratings with the columns of their film."""
        return self.rated.join(small_side(films, self.n_films, FILM_BYTES // (8 * (len(films.columns) + 2))), "item_id")

    def member_bias(self, j: int, over=lambda c: c) -> Column:
        """A member's bias from its ratings with film biases; ``over`` makes the sums those of a window."""
        own = F.when(self.learns(j), self.residual(j))
        return F.coalesce(F.try_divide(over(F.sum(own)), over(F.count(own)) + F.lit(float(self.user_damping[j]))), F.lit(0.0))

    def with_members(self, films: DataFrame) -> DataFrame:
        """The ratings with their film's columns and their member's bias ``u{j}`` in each model."""
        member = Window.partitionBy("user_id")
        return self.with_films(films).withColumns({f"u{j}": self.member_bias(j, lambda c: c.over(member)) for j in self.models})

    def run(self, sweeps: int) -> DataFrame:
        """``item_id`` and the film biases ``b{j}`` of the last sweep."""
        films = materialize(self.first_biases(), "bias-items")
        for _ in range(sweeps - 1):
            taken = self.with_members(films).groupBy("item_id").agg(
                *[F.coalesce(F.sum(F.when(self.learns(j), F.col(f"u{j}"))), F.lit(0.0)).alias(f"t{j}") for j in self.models])
            films = materialize(self._film_biases(self.films.join(taken, "item_id"), [F.col(f"t{j}") for j in self.models]), "bias-items")
        return films


def fit_biases(ratings: DataFrame, sweeps: int = 10, item_damping: float | None = 25.0, user_damping: float | None = 10.0) -> BiasModel:
    """Fit mu, b_i and b_u on ``ratings`` (user_id, item_id, rating), unique per member and film.

    A damping of ``None`` is estimated from the ratings.
    """
    fit = _Sweeps(ratings.drop("left_out"), 1, item_damping, user_damping)
    try:
        films = fit.run(sweeps)
        users = materialize(fit.with_films(films).groupBy("user_id").agg(F.count("*").alias("n"), fit.member_bias(0).alias("b_u")), "bias-users")
    finally:
        fit.rated.unpersist()
    means = ratings.sparkSession.createDataFrame([(fit.mu[0], fit.counts[0])], "mu DOUBLE, n BIGINT")
    items = fit.films.select("item_id", F.col("n0").alias("n")).join(films.select("item_id", F.col("b0").alias("b_i")), "item_id")
    return BiasModel(means=means, items=items, users=users)


def left_out_errors(ratings: DataFrame, models: int, sweeps: int = 10, low: float = 1.0, high: float = 5.0) -> DataFrame:
    """``model, test_rows, rmse, baseline_rmse``: how well each model predicts the ratings it left out.

    ``ratings`` (user_id, item_id, rating, left_out) are unique per member and film; model ``j`` learns only
    from those without bit ``j`` in ``left_out``, which also give its damping counts (empirical Bayes).
    Predictions are clipped to [low, high]; unknown members and films have a bias of 0. The
    baseline is the film's mean rating, or that of all ratings for an unknown film. A
    model that left nothing out has no row.
    """
    fit = _Sweeps(ratings, models, None, None)
    try:
        means = [F.coalesce(F.try_divide(f"s{j}", f"n{j}"), F.lit(fit.mu[j]).cast("double")).alias(f"m{j}") for j in fit.models]
        films = materialize(fit.run(sweeps).join(fit.films, "item_id").select("item_id", *[f"b{j}" for j in fit.models], *means), "bias-items")
        r = F.col("rating").cast("double")
        errors = []
        for j in fit.models:
            guess = F.lit(fit.mu[j]).cast("double") + F.col(f"u{j}") + F.col(f"b{j}")
            clipped = F.when(guess.isNotNull(), F.least(F.greatest(guess, F.lit(low)), F.lit(high)))
            off = lambda value: F.sqrt(F.avg(F.when(~fit.learns(j), F.pow(value - r, 2))))
            errors.append(F.struct(F.lit(j).alias("model"), F.count_if(~fit.learns(j)).alias("test_rows"),
                                   off(clipped).alias("rmse"), off(F.col(f"m{j}")).alias("baseline_rmse")))
        found = fit.with_members(films).agg(F.array(*errors).alias("errors")).select(F.inline("errors"))
        return materialize(found.filter("test_rows > 0"), "bias-errors")
    finally:
        fit.rated.unpersist()
