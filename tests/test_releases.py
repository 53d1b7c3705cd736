"""Tests for linked releases: name resolution and key stability across merges, splits and absences."""

import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from outlay import cli
from outlay.operators.linking import link_tables, named_payments
from outlay.plans import releases
from outlay.queries import staff
from outlay.session import BROADCAST_BYTES, session_settings
from tests import row_by_row as rules
from tests.helpers import (
    make_ledger_df,
    make_ledger_rows,
    count_shuffled_rows,
    collect_sorted_tuples,
    write_rows,
)

SALARY_OVERRIDES = {"category": "PERSONNEL COMPENSATION", "organization": "CLERK"}


def extract_office_name(row: dict) -> str:
    return re.sub(r"^(FISCAL YEAR )?[0-9]{4} ", "", row["organization"])


def resolve_canonical_offices(rows: list[dict]) -> dict[str, str]:
    """Map each office name to its canonical name."""
    names_by_code = defaultdict(set)
    quarters = defaultdict(list)
    for row in rows:
        quarters[extract_office_name(row)].append(row["quarter"])
        if extract_office_name(row) and row["organization_code"]:
            names_by_code[row["organization_code"]].add(extract_office_name(row))
    groups = {name: {name} for name in quarters}
    for names in names_by_code.values():
        merged = set().union(*(groups[name] for name in names))
        groups.update(dict.fromkeys(merged, merged))
    return {
        name: max(sorted(groups[name]), key=lambda n: max(quarters[n]))
        for name in groups
    }


def assert_one_to_one(pairs: set[tuple]) -> None:
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_linking_and_name_lookup_avoid_shuffle_for_frequent_payees(spark):
    names = [f"SHOP {i}" if i < 200 else f"CARD {i % 3}" for i in range(5000)]
    salaries = [SALARY_OVERRIDES | {"vendor_name": "DOE, JO"}] * 2
    ledger = make_ledger_df(
        spark, *({"vendor_name": name} for name in names), *salaries
    )
    broadcast_conf = {BROADCAST_BYTES: 5000, "spark.sql.autoBroadcastJoinThreshold": -1}
    with session_settings(spark, broadcast_conf):
        tables = link_tables(ledger)
        named_df = named_payments(tables).select("id", "payee")
        assert count_shuffled_rows(named_df) < len(names) / 2
        assert collect_sorted_tuples(named_df) == list(
            enumerate([*names, "DOE, JO", "DOE, JO"], 1)
        )
        staff_aliases = tables["aliases"].filter("alias LIKE 'staff:%'")
        assert collect_sorted_tuples(staff_aliases, "alias", "weight") == [
            ("staff:2020Q1:5:CLERK:DOE, JO", 2)
        ]


def test_keys_are_stable_across_name_variants_absences_merges_and_splits(
    spark, tmp_path
):
    def publish_and_get_keys(**payments: dict) -> dict[str, tuple]:
        rows = (row | {"description": name} for name, row in payments.items())
        releases.publish_release(make_ledger_df(spark, *rows), str(tmp_path))
        published_df = releases.read_release(spark, str(tmp_path))["payments"]
        return {
            row.description: (row.office_key, row.payee_key)
            for row in published_df.collect()
        }

    def make_row(name: str, code: str) -> dict:
        return dict(
            organization=name, vendor_name=name, organization_code=code, vendor_id=code
        )

    stable_rows = {
        "firm": make_row("ZED", "1"),
        "person": SALARY_OVERRIDES | {"vendor_name": "DOE, JO A."},
    }
    unmerged_rows = {
        "big": make_row("BIG", "2"),
        "again": make_row("BIG", "2"),
        "small": make_row("ASMALL", "3"),
    }
    first = publish_and_get_keys(
        **stable_rows, **unmerged_rows, visitor=make_row("VISITOR", "4")
    )
    second = publish_and_get_keys(
        **stable_rows,
        **unmerged_rows,
        older_firm=make_row("ABLE", "1") | {"quarter": "2019Q4"},
        older_person=SALARY_OVERRIDES
        | {"vendor_name": "Doe,Jo A", "quarter": "2019Q4"},
        bridge=make_row("ASMALL", "2"),
    )
    assert second["firm"] == second["older_firm"] == first["firm"]
    assert second["person"] == second["older_person"] == first["person"]
    assert second["small"] == second["big"] == first["big"]
    key_changes = releases.read_release(spark, str(tmp_path))["key_changes"]
    assert collect_sorted_tuples(key_changes) == sorted(
        zip(first["small"], first["big"])
    )

    third = publish_and_get_keys(
        **unmerged_rows, visitor=make_row("VISITOR", "4"), firm=make_row("RENAMED", "1")
    )
    assert all(third[name] == first[name] for name in ("big", "visitor", "firm"))
    assert not set(third["small"]) & {key for keys in first.values() for key in keys}
    assert [
        release.number for release in releases.list_releases(spark, str(tmp_path))
    ] == [1, 2, 3]
    assert releases.read_release(spark, str(tmp_path), 1)["payments"].count() == len(
        first
    )


def test_tables_failing_integrity_checks_are_not_published(
    spark, tmp_path, monkeypatch
):
    payment_rows = [{"amount": 5}, {"vendor_name": "OTHER"}]
    dataset_dir = str(tmp_path / "dataset")
    write_rows(
        tmp_path / "spending_ledger.parquet",
        "spending_ledger",
        make_ledger_rows(*payment_rows),
    )
    cli.main(["release", str(tmp_path), dataset_dir])
    ledger = make_ledger_df(spark, *payment_rows)
    valid_tables = releases.read_release(spark, dataset_dir)
    faults = [
        {"offices": valid_tables["offices"].union(valid_tables["offices"])},
        {"payees": valid_tables["payees"].filter("payee = 'OTHER'")},
        {
            "payments": valid_tables["payments"].withColumn(
                "category_key", F.lit(None).cast("string")
            )
        },
        {"payments": valid_tables["payments"].withColumn("amount", F.lit(1))},
    ]
    for fault in faults:
        with pytest.raises(releases.InvalidRelease):
            releases.validate(valid_tables | fault, ledger)

    monkeypatch.setattr(releases, "link_tables", lambda *_: valid_tables | faults[0])
    with pytest.raises(releases.InvalidRelease):
        releases.publish_release(ledger, dataset_dir)
    assert [
        release.total for release in releases.list_releases(spark, dataset_dir)
    ] == ["6.00"]
    latest = named_payments(releases.read_release(spark, dataset_dir))
    assert collect_sorted_tuples(latest, "payee", "amount") == [
        ("ACME", Decimal(5)),
        ("OTHER", Decimal(1)),
    ]
