"""Shared CTEs for the DuckDB reference queries that the tests compare job output against."""

RUN_KEYS = "study_id, iteration, drug, selector, classifier"

NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

VALID_RESPONSES = """
usable AS (
    SELECT *, split_part(inhibitor, ' ', 1) AS drug
    FROM drug_responses WHERE inhibitor IS NOT NULL AND counts > 300 AND isfinite(auc)
)"""

LABELLED = f"""{VALID_RESPONSES},
labelled AS (
    SELECT *, CASE WHEN auc >= q3 THEN 1 WHEN auc <= q1 THEN 0 END AS label
    FROM usable
    JOIN (SELECT drug, quantile_cont(auc, 0.25) AS q1, quantile_cont(auc, 0.75) AS q3 FROM usable GROUP BY drug)
    USING (drug)
)"""

COHORT = f"""{LABELLED},
cohort AS (
    SELECT drug, lab_id, min(label) AS label
    FROM labelled WHERE lab_id IN (SELECT lab_id FROM gene_counts)
    GROUP BY drug, lab_id HAVING count(DISTINCT label) = 1
)"""

FOLDS = f"""{COHORT},
folds AS (SELECT *, (ntile(5) OVER (PARTITION BY drug, label ORDER BY lab_id) - 1)::INT AS fold FROM cohort)"""

MATRIX = """
matrix AS (
    SELECT lab_id, gene, coalesce(mean, 0) AS value, mean IS NULL AS filled
    FROM (
        SELECT lab_id, unnest((SELECT list(DISTINCT gene) FROM gene_counts)) AS gene
        FROM (SELECT DISTINCT lab_id FROM gene_counts)
    )
    LEFT JOIN (SELECT lab_id, gene, avg(cpm) AS mean FROM gene_counts WHERE isfinite(cpm) AND cpm >= 0 GROUP BY ALL)
    USING (lab_id, gene)
)"""

# Box plot statistics over the ``measured(name, kind, value)`` CTE.
BOX_PLOTS = """
boxes AS (
    SELECT name, kind, count(*) AS n, q1, median, q3,
        least(q1, min(value) FILTER (value >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
        greatest(q3, max(value) FILTER (value <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
        count(*) FILTER (value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS n_outliers
    FROM measured JOIN (
        SELECT name, kind, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
            quantile_cont(value, 0.75) AS q3
        FROM measured GROUP BY ALL
    ) USING (name, kind)
    GROUP BY name, kind, q1, median, q3
)"""

_LIST_TOKENS = r"list_filter(string_split(regexp_replace({}, '[\[\],\n]', '', 'g'), ' '), lambda x: x != '')"

CV = f"""
fold_lists AS (
    SELECT {RUN_KEYS}, fold, regexp_extract_all(split_part(samples, ']', 1), '''([^'']*)''', 1) AS names,
        {_LIST_TOKENS.format("true_label")} AS truths,
        {_LIST_TOKENS.format("pred")} AS classes,
        {_LIST_TOKENS.format("pred_prob")} AS scores
    FROM (SELECT DISTINCT * FROM cv_results)
),
cv AS (
    SELECT {RUN_KEYS}, fold, item_no::INT AS item_no, names[item_no] AS lab_id,
        truths[item_no]::DOUBLE::INT AS true_label, classes[item_no]::DOUBLE::INT AS pred,
        scores[item_no]::DOUBLE AS pred_prob
    FROM (
        SELECT *, generate_subscripts(scores, 1) AS item_no FROM fold_lists
        WHERE len(truths) = len(classes) AND len(truths) = len(scores)
            AND list_bool_and(list_transform(truths || classes || scores, lambda x: regexp_full_match(x, {NUMBER_PATTERN})))
            AND list_bool_and(list_transform(truths || classes, lambda x: try_cast(x AS DOUBLE) IN (0, 1)))
    )
)"""

# Parquet statistics ignore NaN, so DuckDB may prune a range filter that only NaN would fail; isfinite is always evaluated.
HOLDOUT = """
holdout AS (
    SELECT DISTINCT * FROM holdout_results
    WHERE true_label IN (0, 1) AND pred IN (0, 1) AND isfinite(pred_prob) AND pred_prob BETWEEN 0 AND 1
)"""

CONFUSION_AGGS = """
    count(*) FILTER (true_label = 1 AND pred = 1) AS tp, count(*) FILTER (true_label = 0 AND pred = 1) AS fp,
    count(*) FILTER (true_label = 0 AND pred = 0) AS tn, count(*) FILTER (true_label = 1 AND pred = 0) AS fn"""

RATES = "tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity"

EXPECTED_RUNS = f"""
ordered AS (
    SELECT DISTINCT study_id, iteration::INT AS iteration, drug, selector, classifier, validation
    FROM studies, unnest(generate_series(1, iterations)) AS i(iteration), unnest(drugs) AS d(drug),
        unnest(selectors) AS s(selector), unnest(classifiers) AS c(classifier)
    WHERE drug IS NOT NULL AND selector IS NOT NULL AND classifier IS NOT NULL
),
missing AS (
    SELECT {RUN_KEYS}, 'cv' AS stage FROM ordered ANTI JOIN cv_results USING ({RUN_KEYS})
    WHERE validation != 'cv_and_test' OR selector != 'random'
    UNION ALL
    SELECT {RUN_KEYS}, 'hold_out' FROM ordered ANTI JOIN holdout_results USING ({RUN_KEYS}) WHERE validation = 'cv_and_test'
)"""

FAMILY_DRUGS = """
family_drugs AS (
    SELECT DISTINCT drug_family, split_part(inhibitor, ' ', 1) AS drug
    FROM drug_families WHERE inhibitor IS NOT NULL AND drug_family IS NOT NULL
)"""


def metrics_sql(predictions_table: str, keys: str = RUN_KEYS) -> str:
    """Build a subquery that computes confusion matrix counts, rates and ROC AUC (using the rank-sum formula)."""
    return f"""(
        SELECT {keys}, {CONFUSION_AGGS}, {RATES}, avg((pred = true_label)::INT) AS accuracy,
            (sum(true_label * mid_rank) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
        FROM (
            SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
            FROM {predictions_table} WINDOW rising AS (PARTITION BY {keys} ORDER BY pred_prob)
        )
        GROUP BY {keys}
    )"""
