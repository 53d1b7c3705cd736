"""Tests for models and sketches: accuracy against held-out data or exact results, and edge cases."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from outlay.models import anomalies, classifiers, vendor_matches
from outlay.models.forecast import forecast_offices
from outlay.models.peer_groups import cluster_offices
from outlay.operators.identities import resolve_staff
from outlay.operators.sketches import estimate_amount_quantiles
from outlay.operators.views import payments
from outlay.queries import audit, offices, spending, staff, with_shared_views
from outlay.sources.tables import read_ledger, read_table
from tests.helpers import (
    make_ledger_df,
    read_json,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


def select(tables: str, sql: str) -> list[tuple]:
    """Run SQL with access to the views shared by the reference SQL queries."""
    return [
        tuple(row.values())
        for row in run_sql(tables, with_shared_views(sql)).to_pylist()
    ]


@pytest.mark.parametrize(
    "task, least",
    [(classifiers.CATEGORY, 0.85), (classifiers.OBJECT_CODE_TASK, 0.80)],
    ids=["category", "object_code"],
)
def test_classifier_accuracy_on_held_out_quarters(
    spark, sample_tables, tmp_path, task, least
):
    ledger = read_ledger(spark, sample_tables)
    result = classifiers.train_and_predict(ledger, task, str(tmp_path))
    rows = collect_dicts(result)
    is_correct = [
        row["predicted"] == row["label"] for row in rows if row["split"] == "test"
    ]
    assert np.mean(is_correct) >= least
    reported_accuracy = read_json(tmp_path / "metrics.json")["accuracy"]
    assert float(reported_accuracy) == pytest.approx(np.mean(is_correct))

    reloaded_result = classifiers.predict(
        payments(ledger), task, classifiers.load_model(str(tmp_path))
    )
    assert collect_sorted_tuples(
        reloaded_result, "id", "predicted"
    ) == collect_sorted_tuples(result, "id", "predicted")


@pytest.mark.parametrize("query", [audit.predict_category, audit.predict_object_code])
def test_every_edge_case_payment_gets_label_from_training_set(
    spark, awkward_tables, query
):
    rows = collect_dicts(query(spark, awkward_tables))
    expected = select(awkward_tables, "SELECT id FROM payments")
    assert sorted((row["id"],) for row in rows) == sorted(expected)
    assert {row["predicted"] for row in rows} <= {
        r["label"] for r in rows if r["split"] == "train"
    }
    assert all((row["label"] is None) == (row["split"] == "unlabeled") for row in rows)
    assert all(0 <= row.get("confidence", 0) <= 1 for row in rows)


@pytest.mark.parametrize("quarter, expected", [("2020Q1", "A B"), ("2024Q1", None)])
def test_classifier_with_one_or_zero_training_rows(spark, tmp_path, quarter, expected):
    ledger = make_ledger_df(
        spark,
        {"category": "a,  b", "quarter": quarter},
        {"category": "LATER", "quarter": "2024Q1"},
    )
    result = classifiers.train_and_predict(ledger, classifiers.CATEGORY, str(tmp_path))
    assert collect_sorted_tuples(result, "predicted") == [(expected,)] * 2


def test_rare_payee_determines_label_in_large_training_set(spark):
    payee_expr = "if(id < 2, 'RARE BINDERY', concat('SHOP ', id % 101)) AS vendor_name"
    label_expr = "if(id < 2 OR id % 5 < 2, 'PRINTING', 'TRAVEL') AS label"
    feature_exprs = payee_expr, "'MONTHLY INVOICE' AS description", "10 AS amount"
    df = spark.range(600_000).selectExpr("id", label_expr, *feature_exprs)
    model = classifiers.train(df, classifiers.CATEGORY)
    predictions = classifiers.predict(df.filter("id < 3"), classifiers.CATEGORY, model)
    assert collect_sorted_tuples(predictions, "id", "predicted") == [
        (0, "PRINTING"),
        (1, "PRINTING"),
        (2, "TRAVEL"),
    ]


def test_classifier_matches_naive_bayes_without_broadcasting_counts(spark, as_if_large):
    text_exprs = (
        "concat('SHOP ', id % 7) AS vendor_name",
        "repeat('FARE ', id % 4) AS description",
    )
    df = spark.range(90).selectExpr(
        "id", "string(id * id % 5) AS label", *text_exprs, "id AS amount"
    )
    task = classifiers.CATEGORY
    train_df = df.filter("id < 50")
    model = classifiers.train(train_df, task)
    actual = collect_sorted_tuples(
        classifiers.predict(df, task, model), "id", "predicted", "confidence"
    )

    indexed_features = enumerate(classifiers._feature_columns(task))
    terms = [
        classifiers._tokenize(text, F.lit(index)) for index, text in indexed_features
    ]
    hash_terms = HashingTF(
        inputCol="col", outputCol="features", numFeatures=model.slots
    ).transform
    label_index = F.array_position(F.lit(model.labels), F.col("label")) - 1
    examples = hash_terms(
        train_df.select(label_index.alias("label"), F.explode(F.array(*terms)))
    )
    reference_model = NaiveBayes(smoothing=0.1).fit(examples)
    expected = reference_model.transform(
        hash_terms(df.select("id", F.concat(*terms).alias("col")))
    )
    assert actual == [
        (
            row.id,
            model.labels[int(row.prediction)],
            pytest.approx(max(row.probability), rel=1e-9),
        )
        for row in expected.orderBy("id").collect()
    ]


@pytest.mark.parametrize(
    "task, column",
    [
        (classifiers.CATEGORY, "category"),
        (classifiers.OBJECT_CODE_TASK, "budget_object_code"),
    ],
    ids=["category", "object_code"],
)
def test_classifier_stores_sparse_term_counts(spark, tmp_path, task, column):
    payment_rows = [
        {
            column: f"L{i % 200}",
            "description": f"ITEM{i % 200}",
            "vendor_name": f"SHOP{i}",
        }
        for i in range(2000)
    ]
    result = classifiers.train_and_predict(
        make_ledger_df(spark, *payment_rows), task, str(tmp_path)
    )
    assert collect_sorted_tuples(result, "id", "predicted") == collect_sorted_tuples(
        result, "id", "label"
    )
    files = (pq.read_metadata(file).to_dict() for file in tmp_path.rglob("*.parquet"))
    chunks = (
        chunk
        for file in files
        for group in file["row_groups"]
        for chunk in group["columns"]
    )
    assert (
        len(payment_rows)
        < sum(chunk["num_values"] for chunk in chunks)
        < 10 * len(payment_rows)
    )


@pytest.mark.parametrize("task", [classifiers.CATEGORY, classifiers.OBJECT_CODE_TASK])
def test_predict_does_not_broadcast_text_scores(spark, task):
    text_exprs = (
        "concat('SHOP', id) AS vendor_name",
        "concat('ITEM', id % 40) AS description",
    )
    other_exprs = "string(id % 40) AS label", "'TRAVEL' AS category", "10 AS amount"
    df = spark.range(2000).selectExpr("id", *text_exprs, *other_exprs)
    predictions = classifiers.predict(df, task, classifiers.train(df, task))
    actual = sorted((row.id, row.predicted) for row in predictions.collect())
    assert actual == collect_sorted_tuples(df, "id", "label")
    assert (
        "BroadcastExchange"
        not in predictions._jdf.queryExecution().executedPlan().toString()
    )


def test_vendor_matches_on_held_out_pairs(spark, sample_tables, tmp_path):
    pairs = read_table(spark, sample_tables, "vendor_pairs")
    labels = dict(collect_sorted_tuples(pairs, "pair_id", "same_vendor"))
    scored = vendor_matches.train_and_score(pairs, str(tmp_path))
    predictions = collect_sorted_tuples(
        scored.filter("split = 'test'"), "pair_id", "predicted"
    )
    confusion = Counter(
        (predicted, labels[pair_id]) for pair_id, predicted in predictions
    )
    true_positives = confusion[True, True]
    errors = confusion[True, False] + confusion[False, True]
    f1 = 2 * true_positives / (2 * true_positives + errors)
    assert f1 >= 0.85 and float(
        read_json(tmp_path / "metrics.json")["f1"]
    ) == pytest.approx(f1)

    lowercase_name = F.translate(
        "name_a", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    swapped_columns = {"name_a": F.col("name_b"), "name_b": lowercase_name}
    swapped_pairs = vendor_matches.with_features(pairs.withColumns(swapped_columns))
    rescored = vendor_matches.score(
        swapped_pairs, vendor_matches.load_model(str(tmp_path))
    )
    assert collect_sorted_tuples(rescored, "pair_id", "score") == collect_sorted_tuples(
        scored, "pair_id", "score"
    )


@pytest.mark.parametrize("label", ["same_vendor", "true", "false", "NULL"])
def test_vendor_matches_with_edge_case_names_and_labels(
    spark, awkward_tables, tmp_path, label
):
    pairs = read_table(spark, awkward_tables, "vendor_pairs")
    pairs = pairs.withColumn("same_vendor", F.expr(label).cast("boolean"))
    rows = collect_dicts(vendor_matches.train_and_score(pairs, str(tmp_path)))
    assert len(rows) == pairs.count()
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )


def test_forecast_returns_expected_rows(spark, tables):
    totals_sql = "SELECT organization, quarter, sum(amount) FROM payments WHERE in_calendar GROUP BY ALL"
    totals = {
        (office, quarter): total
        for office, quarter, total in select(tables, totals_sql)
        if office
    }

    def get_next_quarter(quarter: str) -> str:
        year, number = map(int, quarter.split("Q"))
        return f"{year + number // 4}Q{number % 4 + 1}"

    target_quarters = sorted({quarter for _, quarter in totals})[-4:]
    target_quarters.append(get_next_quarter(target_quarters[-1]))
    expected = [
        (
            office,
            get_next_quarter(quarter),
            amount,
            totals.get((office, get_next_quarter(quarter))),
        )
        for (office, quarter), amount in sorted(totals.items())
        if get_next_quarter(quarter) in target_quarters
    ]
    actual = collect_sorted_tuples(offices.forecast_office_spending(spark, tables))
    assert [row[:4] for row in actual] == expected
    assert all(math.isfinite(row[4]) for row in actual)


def test_forecast_beats_previous_quarter_baseline_without_target_leakage(
    spark, sample_tables
):
    ledger = read_ledger(spark, sample_tables)
    rows = collect_dicts(forecast_offices(ledger))
    errors = {
        column: sum(
            abs(float(row[column]) - float(row["actual"]))
            for row in rows
            if row["actual"]
        )
        for column in ("forecast", "previous")
    }
    assert errors["forecast"] < 0.9 * errors["previous"]

    first_quarter = min(row["quarter"] for row in rows)
    inflated_amount = F.when(
        F.col("quarter") >= first_quarter, F.col("amount") * 9
    ).otherwise(F.col("amount"))
    inflated_rows = collect_dicts(
        forecast_offices(ledger.withColumn("amount", inflated_amount))
    )
    before, after = (
        {
            row["office"]: row["forecast"]
            for row in run
            if row["quarter"] == first_quarter
        }
        for run in (rows, inflated_rows)
    )
    assert after == pytest.approx(before)


def test_forecast_uses_long_term_spending_history(spark):
    recent_rows = [
        {"organization": office, "quarter": "2020Q1", "amount": 100} for office in "AB"
    ]
    ledger = make_ledger_df(
        spark, *recent_rows, {"organization": "B", "quarter": "2015Q1", "amount": 9000}
    )
    latest = forecast_offices(ledger).filter("quarter = '2020Q2'")
    (_, without_history), (_, with_history) = collect_sorted_tuples(
        latest, "office", "forecast"
    )
    assert without_history == pytest.approx(100) and with_history > 105


def test_peer_groups_separate_offices_by_minor_categories(spark):
    payment_rows = [
        {"organization": f"HON. {office}", "category": category, "amount": amount}
        for office in range(50)
        for category, amount in [
            *((f"COMMON {i}", 100 + (office * i) % 3) for i in range(64)),
            *((f"OWN {office % 5} {i}", 400) for i in range(4)),
        ]
    ]
    k5_rows, k2_rows = (
        collect_dicts(cluster_offices(make_ledger_df(spark, *payment_rows), k))
        for k in (5, 2)
    )
    assert len({(int(row["office"][5:]) % 5, row["cluster"]) for row in k5_rows}) == 5
    assert sum(row["distance"] for row in k5_rows) < 0.01 * sum(
        row["distance"] for row in k2_rows
    )


def test_peer_groups_are_compact_and_converged(spark, sample_tables):
    aggregates = select(
        sample_tables,
        """SELECT office, trim(regexp_replace(upper(category), '[ ,]+', ' ', 'g')) AS kind,
        count(*), sum(amount) FROM member_payments WHERE amount > 0 AND kind <> '' GROUP BY ALL""",
    )
    categories = sorted({row[1] for row in aggregates})
    counts = Counter()
    totals = defaultdict(Counter)
    for office, category, count, amount in aggregates:
        counts[office] += count
        totals[office][category] = amount
    rows = collect_sorted_tuples(offices.cluster_offices(spark, sample_tables))
    active_offices = sorted(office for office in counts if counts[office] >= 20)
    assert [row[:3] for row in rows] == [
        (o, counts[o], totals[o].total()) for o in active_offices
    ]

    amounts = np.array(
        [
            [totals[office][category] for category in categories]
            for office in active_offices
        ],
        float,
    )
    profiles = amounts / amounts.sum(axis=1, keepdims=True)
    clusters = np.array([row[3] for row in rows])
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert [row[4] for row in rows] == pytest.approx(assigned_distances, abs=1e-12)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.95
    assert (
        assigned_distances.sum() <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize("payment_count, clustered", [(19, 0), (20, 1)])
def test_peer_groups_with_fewer_offices_than_clusters(spark, payment_count, clustered):
    result = cluster_offices(
        make_ledger_df(spark, *[{}] * payment_count, {"category": " ,"})
    )
    assert (
        collect_sorted_tuples(result, "cluster", "distance") == [(0, 0.0)] * clustered
    )


def test_injected_overpayments_rank_high_in_audit_queue(spark, sample_tables):
    ledger = read_ledger(spark, sample_tables)
    candidates = sorted(
        select(sample_tables, "SELECT id FROM purchases WHERE amount > 50")
    )
    injected_ids = [key for (key,) in random.Random(3).sample(candidates, 40)]
    inflated_amount = F.when(
        F.col("id").isin(injected_ids), F.col("amount") * 1000
    ).otherwise(F.col("amount"))
    scored = anomalies.score_payments(ledger.withColumn("amount", inflated_amount))
    queued_ids = {
        key
        for (key,) in collect_sorted_tuples(
            anomalies.build_audit_queue(scored, 60), "id"
        )
    }
    assert len(queued_ids & set(injected_ids)) >= 36


def test_anomaly_reason_identifies_group_where_payment_is_outlier(spark):
    rent_rows = [{"vendor_name": "LANDLORD", "amount": 5000}] * 30
    coffee_rows = [{"vendor_name": "CAFE", "amount": 5}] * 30
    ledger = make_ledger_df(
        spark, {"vendor_name": "CAFE", "amount": 5000}, *rent_rows, *coffee_rows
    )
    top_row = anomalies.build_audit_queue(anomalies.score_payments(ledger), 1).first()
    assert (top_row.id, top_row.reason) == (1, "vendor") and top_row.vendor_z > 3


def test_zero_amounts_score_zero_and_do_not_affect_baselines(spark):
    nonzero_rows = [{"amount": amount} for amount in (90, 100, 110, 1000, 10)]
    without_zeros, with_zeros = (
        dict(
            collect_sorted_tuples(
                anomalies.score_payments(make_ledger_df(spark, *rows)),
                "amount",
                "score",
            )
        )
        for rows in (nonzero_rows, [*nonzero_rows, {"amount": 0}, {"amount": None}])
    )
    assert with_zeros == without_zeros | {0: 0}
    assert without_zeros[1000] > without_zeros[10] > without_zeros[100]


def test_audit_queue_query(spark, awkward_tables):
    scores = collect_sorted_tuples(
        audit.score_unusual_payments(spark, awkward_tables), "score"
    )
    queue = collect_sorted_tuples(
        audit.unusual_payment_queue(spark, awkward_tables), "position", "score"
    )
    assert queue == [
        (position, score) for position, (score,) in enumerate(scores[::-1][:1000], 1)
    ]


def test_every_edge_case_payment_gets_finite_score(spark, awkward_tables, as_if_large):
    rows = collect_sorted_tuples(
        audit.score_unusual_payments(spark, awkward_tables), "id", "score"
    )
    assert [row[:1] for row in rows] == sorted(
        select(awkward_tables, "SELECT id FROM payments")
    )
    assert all(math.isfinite(score) and score >= 0 for _, score in rows)


def make_payroll(spark, *stints: tuple[str, str, str]):
    """Build a synthetic payroll ledger from (name, office, space-separated quarters) tuples."""
    rows = [
        {"vendor_name": name, "organization": office, "quarter": quarter}
        for name, office, quarters in stints
        for quarter in quarters.split()
    ]
    return make_ledger_df(
        spark, *(row | {"category": "PERSONNEL COMPENSATION"} for row in rows)
    )


def test_staff_resolution_merges_name_variants_and_separates_people_with_same_name(
    spark,
):
    people = [
        [
            ("O'MU\xd1OZ, ANA B.", "2019 HON. A", "2019Q3 2019Q4"),
            ("omunoz,ana", "HON.  A", "2020Q1"),
            ("OMUNOZ ANA B", "BUREAU", "2020Q1 2020Q2"),
            ("OMUNOZ ANA", "HON. C", "2021Q1"),
        ],
        [("DOE, JO A.", "HON. A", "2020Q1")],
        [("DOE, JO Z.", "HON. A", "2020Q2")],
        [("ROE, AL", "HON. A", "2020Q1 2020Q2 2020Q3 2021Q4")],
        [("ROE, AL", "HON. B", "2020Q1 2020Q2"), ("ROE AL", "HON. C", "2020Q3")],
        [("POE, ED", "HON. A", "2010Q1")],
        [("POE, ED", "HON. B", "2020Q1")],
    ]
    stints_by_id = defaultdict(list)
    resolved = resolve_staff(
        make_payroll(spark, *(stint for person in people for stint in person))
    )
    for name, office, staff_id in collect_sorted_tuples(
        resolved, "name", "office", "staff_id"
    ):
        stints_by_id[staff_id].append((name, office))
    assert sorted(stints_by_id.values()) == sorted(
        sorted(stint[:2] for stint in person) for person in people
    )

    (first_id,) = (
        resolve_staff(make_payroll(spark, people[0][0])).select("staff_id").first()
    )
    assert len(stints_by_id[first_id]) == 4


def staff_ids(spark, *stints: tuple[str, str, str], issued=None) -> list[str]:
    """Return the resolved staff ID for each employment stint."""
    rows = collect_dicts(resolve_staff(make_payroll(spark, *stints), issued))
    return [
        row["staff_id"]
        for name, office, quarters in stints
        for row in rows
        if (row["name"], row["office"]) == (name, office)
        and row["first_quarter"] <= quarters[:6] <= row["last_quarter"]
    ]


def test_rehires_and_new_staff_do_not_change_existing_ids(spark):
    earlier_stints = [
        ("KAY, LU M.", "HON. A", "2019Q1 2019Q2"),
        ("KAY, LU M.", "HON. B", "2019Q3 2019Q4"),
        ("DOE, JO", "HON. A", "2019Q1 2019Q2"),
        ("DOE, JO A.", "HON. B", "2019Q3 2019Q4"),
        ("POE, ED", "HON. A", "2009Q3"),
    ]
    later_stints = [
        ("KAY, LU M.", "HON. A", "2020Q1"),
        ("DOE, JO Z.", "HON. C", "2024Q1"),
        ("POE ED", "HON. A", "2025Q1"),
    ]
    kay_id, _, doe_id, _, poe_id = before = staff_ids(spark, *earlier_stints)
    *after, rehire_id, other_doe_id, other_poe_id = staff_ids(
        spark, *earlier_stints, *later_stints
    )
    assert (
        after == before == [kay_id, kay_id, doe_id, doe_id, poe_id]
        and rehire_id == kay_id
    )
    assert len({kay_id, doe_id, poe_id, other_doe_id, other_poe_id}) == 5


def test_issued_ids_are_stable_after_backfill(spark):
    existing_stint = ("ROE, AL", "HON. B", "2020Q1")
    backfilled_stint = ("ROE AL", "HON. A", "2019Q4")
    issued = resolve_staff(make_payroll(spark, existing_stint))
    assert (
        staff_ids(spark, existing_stint, backfilled_stint, issued=issued)
        == [issued.first().staff_id] * 2
    )


def test_issued_ids_are_stable_after_appending_two_years(spark, large_tables):
    ledger = read_ledger(spark, large_tables)
    columns = "name", "office", "first_quarter", "staff_id"
    issued = resolve_staff(ledger.filter("quarter <= '2023Q4'"))
    updated = resolve_staff(ledger, issued).filter("first_quarter <= '2023Q4'")
    assert collect_sorted_tuples(updated, *columns) == collect_sorted_tuples(
        issued, *columns
    )


def test_staff_ids_cover_all_payroll_payments(spark, tables):
    expected = select(
        tables,
        """SELECT vendor_name, organization, count(*), sum(amount) FROM named_payments
        WHERE category = 'PERSONNEL COMPENSATION' AND in_calendar AND organization <> ''
        AND name_key <> '' GROUP BY ALL""",
    )
    resolved = staff.resolve_staff_identities(spark, tables).dropna()
    assert collect_sorted_tuples(
        resolved.groupBy("name", "office").sum("payments", "pay")
    ) == sorted(expected)


def assert_quantiles(stats: tuple, sorted_amounts: list[Decimal]) -> None:
    count, minimum, *estimates, maximum = stats
    assert (count, minimum, maximum) == (
        len(sorted_amounts),
        sorted_amounts[0],
        sorted_amounts[-1],
    )
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
        min_rank = bisect_left(sorted_amounts, estimate) + 1
        max_rank = bisect_right(sorted_amounts, estimate)
        tolerance = 0.001 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * count <= max_rank + tolerance
        )


def test_amount_quantiles(spark, tables):
    amounts_sql = (
        "SELECT year, category, list(amount ORDER BY amount) FROM reported GROUP BY ALL"
    )
    exact_groups = sorted(group for group in select(tables, amounts_sql) if group[1])
    estimates = collect_sorted_tuples(spending.approx_amount_quantiles(spark, tables))
    for row, group in zip(estimates, exact_groups, strict=True):
        assert row[:2] == group[:2]
        assert_quantiles(row[2:], group[2])


def test_amount_quantiles_for_group_larger_than_sketch(spark):
    base = Decimal("9999999999000000.01")
    size = 400_000
    amounts = spark.range(size).select(
        (F.col("id") + base).cast("decimal(18,2)").alias("amount")
    )
    constants = {"record_type": "DETAIL", "category": "TRAVEL", "fiscal_year": "2020"}
    ledger = amounts.withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )
    assert_quantiles(
        estimate_amount_quantiles(ledger).first()[2:],
        [base + offset for offset in range(size)],
    )
