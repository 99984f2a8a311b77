"""DuckDB SQL fragments used to build each query's reference SQL.

They share no code with the Spark implementation and are deliberately unoptimized, so they provide
an independent check. Functions that build a relation return a parenthesised subquery.
"""

from collections.abc import Mapping, Sequence

IS_ON_SCALE = "rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"
IS_VALID = f"user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL AND {IS_ON_SCALE}"
RATING_FIELDS = "user_id, item_id, rating, epoch_s"

UTC_TIME = "make_timestamp(epoch_s * 1000000)"
RATING_YEAR = f"year({UTC_TIME})::INTEGER"
RELEASE_YEAR = r"TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INTEGER)"
PRIMARY_GENRE = "CASE WHEN genres NOT LIKE '|%' THEN split_part(genres, '|', 1) END"

LAMBDA_GRID = (4.25, 4.5, 4.6, 4.7, 5)

ID_KEYS = {"item": "item_id", "user": "user_id"}
TIME_INVARIANT_KEYS = {**ID_KEYS, "genres": "genres"}
RATING_YEAR_KEYS = {**TIME_INVARIANT_KEYS, "year": "rating_year"}
RELEASE_YEAR_KEYS = {**TIME_INVARIANT_KEYS, "year": "release_year"}


def filter_valid(ratings: str) -> str:
    """Select the valid rows and add ``rating_year``."""
    return f"(SELECT {RATING_FIELDS}, {RATING_YEAR} AS rating_year FROM {ratings} WHERE {IS_VALID})"


def with_movies(rows: str, movies: str = "movies") -> str:
    """Left join movies to add ``title``, ``genres``, ``release_year`` and ``primary_genre``."""
    return f"""(
        SELECT r.*, title, genres, {RELEASE_YEAR} AS release_year, {PRIMARY_GENRE} AS primary_genre
        FROM {rows} r LEFT JOIN {movies} m ON r.item_id = m.item_id)"""


VALID_RATINGS = filter_valid("ratings")
VALID_PROBES = filter_valid("probe_ratings")
TRAIN = with_movies(VALID_RATINGS)
PROBE = with_movies(VALID_PROBES)
EVENTS = f"""(
    SELECT DISTINCT *, {UTC_TIME}::DATE AS rating_day, {RATING_YEAR} AS rating_year
    FROM rating_feed WHERE {IS_VALID})"""


def _parse_number(field_index: int, data_type: str, fraction_pattern: str = "") -> str:
    text = f"string_split(line, '::')[{field_index}]"
    is_numeric = f"regexp_full_match({text}, ' *-?[0-9]+{fraction_pattern} *')"
    return f"CASE WHEN {is_numeric} THEN TRY_CAST(trim({text}) AS {data_type}) END"


RATING_LINES = f"""(
    SELECT *, {_parse_number(1, "BIGINT")} AS user_id, {_parse_number(2, "BIGINT")} AS item_id,
           {_parse_number(3, "DOUBLE", "([.][0-9]+)?")} AS rating,
           ({_parse_number(4, "INTEGER")})::BIGINT AS epoch_s
    FROM rating_lines)"""
MOVIE_LINES = f"""(
    SELECT line_no, {_parse_number(1, "BIGINT")} AS item_id,
           nullif(string_split(line, '::')[2], '') AS title,
           nullif(string_split(line, '::')[3], '') AS genres
    FROM movie_lines)"""
DELIVERED_MOVIES = f"""(
    SELECT item_id, title, genres FROM {MOVIE_LINES} WHERE item_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY item_id))"""


def clamp(expr: str) -> str:
    """Clamp an expression to the rating scale."""
    return f"CASE WHEN {expr} < 0.5 THEN 0.5 WHEN {expr} > 5 THEN 5 ELSE {expr} END"


def rmse(prediction: str) -> str:
    """Build the aggregate expression for a prediction's root mean squared error."""
    return f"sqrt(avg(pow(rating - ({prediction}), 2)))"


def fitted(
    train: str = TRAIN,
    keys: Mapping[str, str] = RATING_YEAR_KEYS,
    lam: str = "4.6",
    variant: str = "'only'",
) -> str:
    """Add ``mu`` and each effect's ``NAME_effect`` and ``NAME_support`` to the training rows.

    A separate model is fitted for each value of ``variant``. In ``lam``, NAME is a placeholder
    for the effect name.
    """
    subquery = f"""(
        SELECT *, {variant} AS model_id, avg(rating) OVER (PARTITION BY {variant}) AS mu
        FROM {train})"""
    residual = "rating - mu"
    for name, key in keys.items():
        key_window = f"OVER (PARTITION BY model_id, {key})"
        subquery = f"""(
            SELECT *, count(*) {key_window} AS {name}_support,
                   sum({residual}) {key_window} / (count(*) {key_window} + {lam.replace("NAME", name)})
                       AS {name}_effect
            FROM {subquery})"""
        residual += f" - {name}_effect"
    return subquery


def with_predictions(
    test: str = PROBE,
    train: str = TRAIN,
    keys: Mapping[str, str] = RATING_YEAR_KEYS,
    lam: str = "4.6",
    variant: str = "'only'",
) -> str:
    """Add the ``fitted`` columns, ``pred`` and ``served`` to the test rows.

    ``pred`` is null for an unseen key. ``served`` defaults missing effects to 0 and is clamped to
    the rating scale.
    """
    columns = ", ".join(f"{name}_effect, {name}_support" for name in keys)
    joins = " ".join(
        f"""LEFT JOIN (
            SELECT model_id, {key}, min({name}_effect) AS {name}_effect, count(*) AS {name}_support
            FROM fit GROUP BY ALL
        ) {name}_fit ON t.model_id = {name}_fit.model_id
                    AND t.{key} IS NOT DISTINCT FROM {name}_fit.{key}"""
        for name, key in keys.items()
    )
    nullable_pred = " + ".join(["mu", *(f"{name}_effect" for name in keys)])
    coalesced_pred = " + ".join(
        ["mu", *(f"coalesce({name}_effect, 0)" for name in keys)]
    )
    return f"""(
        WITH fit AS MATERIALIZED {fitted(train, keys, lam, variant)}
        SELECT t.*, mu, {columns}, {nullable_pred} AS pred, {clamp(coalesced_pred)} AS served
        FROM (SELECT *, {variant} AS model_id FROM {test}) t
        LEFT JOIN (SELECT model_id, min(mu) AS mu FROM fit GROUP BY ALL) means
            ON t.model_id = means.model_id
        {joins})"""


def effect_rows(fitted_sql: str) -> str:
    """Reshape a ``fitted`` rating-year model to one row per effect and key, plus one for ``mu``."""
    effect_unions = " ".join(
        f"""UNION ALL
        SELECT '{name}', {key}::VARCHAR, count(*), min({name}_effect) FROM fit GROUP BY {key}"""
        for name, key in RATING_YEAR_KEYS.items()
    )
    return f"""(
        WITH fit AS MATERIALIZED {fitted_sql}
        SELECT 'mu' AS effect, NULL::VARCHAR AS effect_key, count(*) AS n_ratings, min(mu) AS value
        FROM fit {effect_unions})"""


def _order_by_digest(salt: str, seed: int) -> str:
    return f"ORDER BY md5(concat_ws(':', {seed}, '{salt}', user_id, item_id, epoch_s)), rating"


def with_folds(rows: str, n_folds: int = 5, seed: int = 1) -> str:
    """Assign each row a cross-validation ``fold``."""
    fold = f"(row_number() OVER ({_order_by_digest('fold', seed)}) - 1) % {n_folds}"
    return f"(SELECT *, ({fold})::INTEGER AS fold FROM {rows})"


def drawn(rows: str, salt: str, seed: int = 1, one_in: int = 10) -> str:
    """Add each row's ``stratum`` and a ``drawn`` flag marking the stratified sample."""
    return f"""(
        WITH pool AS MATERIALIZED (SELECT {RATING_FIELDS} FROM {rows}),
        cuts AS (
            SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS cut
            FROM pool),
        stratified AS (
            SELECT *,
                   greatest(1, (SELECT count(*) FROM cuts WHERE cut < rating))::INTEGER AS stratum
            FROM pool)
        SELECT *, row_number() OVER (PARTITION BY stratum {_order_by_digest(salt, seed)})
                  <= (count(*) OVER (PARTITION BY stratum) + {one_in - 1}) // {one_in} AS drawn
        FROM stratified)"""


def held_out(rows: str, salt: str, seed: int = 1, one_in: int = 10) -> str:
    """Extend ``drawn`` with ``taken``: sampled rows whose user and movie have unsampled rows."""
    return f"""(
        SELECT *, drawn AND bool_or(NOT drawn) OVER (PARTITION BY user_id)
                        AND bool_or(NOT drawn) OVER (PARTITION BY item_id) AS taken
        FROM {drawn(rows, salt, seed, one_in)})"""


def with_sessions(rows: str) -> str:
    """Sessionize each user's rows, adding ``session_no``."""
    user_window = "OVER (PARTITION BY user_id ORDER BY epoch_s)"
    return f"""(
        SELECT *, (sum(coalesce(pause > 1800, true)::INTEGER) {user_window})::BIGINT AS session_no
        FROM (SELECT *, epoch_s - lag(epoch_s) {user_window} AS pause FROM {rows}))"""


def fold_scores(
    train: str = TRAIN,
    n_folds: int = 5,
    lams: Sequence[float] = LAMBDA_GRID,
    seed: int = 1,
) -> str:
    """Compute the RMSE for each ``lam`` and ``fold``, fitting a separate model for each pair."""
    predictions = with_predictions(
        "(SELECT * FROM trials WHERE fold = test_fold)",
        "(SELECT * FROM trials WHERE fold <> test_fold)",
        RELEASE_YEAR_KEYS,
        lam="lam",
        variant="test_fold * 100 + lam",
    )
    return f"""(
        WITH grid AS (
            SELECT unnest({list(lams)}::DOUBLE[]) AS lam, range::INTEGER AS test_fold
            FROM range({n_folds})),
        dealt AS MATERIALIZED (
            SELECT user_id, item_id, rating, genres, release_year, fold
            FROM {with_folds(train, n_folds, seed)}),
        trials AS (SELECT * FROM dealt, grid)
        SELECT lam, test_fold AS fold, count(pred) AS n_scored,
               count(rating) - count(pred) AS n_unscored, {rmse("pred")} AS rmse
        FROM grid LEFT JOIN {predictions} USING (lam, test_fold) GROUP BY lam, test_fold)"""


def tuning_curve(train: str = TRAIN, **cv_options) -> str:
    """Average the ``fold_scores`` per ``lam`` and flag the lowest mean RMSE."""
    return f"""(
        SELECT *, mean_rmse IS NOT NULL
                  AND row_number() OVER (ORDER BY round(mean_rmse, 12), lam) = 1 AS is_best
        FROM (
            SELECT lam, CASE WHEN count(rmse) = count(*) THEN avg(rmse) END AS mean_rmse
            FROM {fold_scores(train, **cv_options)} GROUP BY lam))"""


def tuned_model(train: str = TRAIN, test: str = PROBE, **cv_options) -> str:
    """Compute the test error metrics of the model fitted with the best ``lam``."""
    return f"""(
        WITH best AS MATERIALIZED (SELECT lam FROM {tuning_curve(train, **cv_options)} WHERE is_best)
        SELECT (SELECT lam FROM best) AS lam, (SELECT avg(rating) FROM {train}) AS mu,
               count(pred) AS n_scored, count(*) - count(pred) AS n_unscored,
               {rmse("pred")} AS rmse, {rmse(clamp("pred"))} AS rmse_clamped,
               count(*) FILTER (pred NOT BETWEEN 0.5 AND 5) AS n_clamped
        FROM {with_predictions(test, train, lam="(SELECT lam FROM best)")}
        HAVING EXISTS (SELECT * FROM best))"""


def analysis_run(
    run_name: str,
    seed: int = 1,
    one_in: int = 10,
    n_folds: int = 5,
    lams: Sequence[float] = LAMBDA_GRID,
    excluded_genres: Sequence[str] = (),
) -> str:
    """Compute a three-way split's row counts and the ``tuned_model_errors`` on its holdout set."""
    dev_rows = f"""(
        SELECT * FROM {with_movies("first_draw")}
        WHERE NOT taken AND NOT list_contains({list(excluded_genres)}::VARCHAR[], primary_genre))"""
    tuned_errors = tuned_model(
        "train", "holdout", n_folds=n_folds, lams=lams, seed=seed
    )
    return f"""(
        WITH first_draw AS MATERIALIZED {held_out(VALID_RATINGS, "holdout", seed, one_in)},
        second_draw AS MATERIALIZED {held_out(dev_rows, "validation", seed, one_in)},
        holdout AS MATERIALIZED {with_movies(filter_valid("(FROM first_draw WHERE taken)"))},
        train AS MATERIALIZED {with_movies(filter_valid("(FROM second_draw WHERE NOT taken)"))}
        SELECT sizes.*, lam, n_unscored, rmse, rmse_clamped
        FROM (
            SELECT '{run_name}' AS run_name, count(*) FILTER (NOT taken) AS n_train,
                   count(*) FILTER (taken) AS n_validation,
                   (SELECT count(*) FROM holdout) AS n_holdout
            FROM second_draw) sizes
        LEFT JOIN {tuned_errors} ON true)"""


def ladder(train: str = TRAIN, test: str = PROBE) -> str:
    """Compute the RMSE of the five nested unregularized models."""
    model_unions, prediction = "", "mu"
    for step, name in enumerate(RATING_YEAR_KEYS, start=1):
        prediction += f" + {name}_effect"
        model_unions += f"""
            UNION ALL SELECT '{name}', {step}, 'holdout', count({prediction}),
                             count(*) - count({prediction}), {rmse(prediction)} FROM tested"""
    return f"""(
        WITH tested AS MATERIALIZED {with_predictions(test, train, lam="0")}
        SELECT 'mean' AS model, 0 AS step, 'train' AS eval_split, count(*) AS n_scored,
               0::BIGINT AS n_unscored, stddev_pop(rating) AS rmse
        FROM {train} {model_unions})"""


def leaderboard(train: str = TRAIN, test: str = PROBE) -> str:
    """Rank the models from ``ladder`` and ``tuned_model_errors`` by descending RMSE."""
    return f"""(
        WITH tuned AS MATERIALIZED {tuned_model(train, test)},
        models AS (
            SELECT model, step, rmse FROM {ladder(train, test)}
            UNION ALL SELECT 'regularized', 5, max(rmse) FROM tuned
            UNION ALL SELECT 'clamped', 6, max(rmse_clamped) FROM tuned)
        SELECT model, (row_number() OVER w)::INTEGER AS position, rmse,
               round_even((rmse - lag(rmse) OVER w) / nullif(lag(rmse) OVER w, 0) * 100, 3) + 0
                   AS pct_change
        FROM models WINDOW w AS (ORDER BY round(rmse, 9) DESC NULLS LAST, step))"""
