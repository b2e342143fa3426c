from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd
import pytest

from accountlens.models.matching import (
    MatchingConfig,
    link_customers,
    match_probabilities,
)
from accountlens.queries import identity
from accountlens.queries.sql import load_sql
from accountlens.queries.warehouse import Warehouse
from accountlens.sources.datasets import CUSTOMERS
from tests.brute_force import find_connected_components
from tests.helpers import (
    assert_same_rows,
    make_export_df,
    rows,
    run_sql,
    run_sql_to_pandas,
)


@pytest.fixture(params=["tables", "odd_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def load_crm_with_companies(folder: str) -> pd.DataFrame:
    crm = run_sql_to_pandas("name_keys", folder)
    edges = [(row, row) for row in crm.source_row]
    for keys in (["id_key"], ["country", "name_key"]):
        edges += [
            (row, group.min())
            for _, group in crm.groupby(keys).source_row
            for row in group
        ]
    return crm.assign(company_row=crm.source_row.map(find_connected_components(edges)))


def test_clusters_link_ids_and_names_transitively(spark, folder):
    crm = load_crm_with_companies(folder)
    cluster_sizes = Counter(crm.company_row)
    expected = [
        (
            row.source_row,
            row.customer_id,
            row.company_row,
            cluster_sizes[row.company_row],
        )
        for row in crm.itertuples()
    ]
    assert_same_rows(
        identity.customer_identity_clusters(spark, folder).collect(), expected
    )


def test_company_profile_counts_each_id_once(spark, folder):
    crm = load_crm_with_companies(folder)
    company_by_id = (
        crm.dropna(subset="id_key").set_index("id_key").company_row.to_dict()
    )
    names = (
        run_sql_to_pandas("clean_customers", folder)
        .set_index("source_row")
        .customer_name
    )
    orders = run_sql_to_pandas("first_orders", folder)
    tickets = run_sql_to_pandas("clean_tickets", folder)
    order_company = orders.customer_id.map(company_by_id)
    ticket_company = tickets.customer_id.str.strip().map(company_by_id)

    expected = []
    for company, members in crm.groupby("company_row"):
        company_orders = orders[order_company == company]
        company_tickets = tickets[ticket_company == company]
        revenue = round(float(company_orders.net_revenue.sum()), 8)
        scores = company_tickets.satisfaction_score.dropna()
        expected.append(
            (
                company,
                names[members.source_row.max()],
                members.id_key.nunique(),
                int(company_orders.order_id.count()),
                revenue,
                int(company_tickets.ticket_id.count()),
                float(scores.mean()) if len(scores) else None,
                (
                    "High"
                    if revenue >= 10_000
                    else "Medium" if revenue >= 1_000 else "Low"
                ),
            )
        )
    assert_same_rows(identity.company_profile(spark, folder).collect(), expected)


def test_golden_record_uses_latest_non_empty_value_per_column(spark, folder):
    company_by_row = (
        load_crm_with_companies(folder).set_index("source_row").company_row.to_dict()
    )
    records_by_company = defaultdict(list)
    for row in sorted(
        run_sql(load_sql("clean_customers"), folder).to_pylist(),
        key=lambda row: row["source_row"],
    ):
        values = {
            name: value.strip() if isinstance(value, str) else value
            for name, value in row.items()
        }
        records_by_company[company_by_row[row["source_row"]]].append(values)

    expected = []
    for company, members in records_by_company.items():
        non_empty_values = {
            name: [row[name] for row in members if row[name]]
            for name in CUSTOMERS.columns
        }
        latest_values = [
            values[-1] if values else None for values in non_empty_values.values()
        ]
        filled_columns = [
            name
            for name, values in non_empty_values.items()
            if values and not members[-1][name]
        ]
        conflicting_columns = [
            name for name, values in non_empty_values.items() if len(set(values)) > 1
        ]
        expected.append(
            (
                company,
                len(members),
                *latest_values,
                ",".join(filled_columns),
                ",".join(conflicting_columns),
            )
        )
    assert any(row[-2] for row in expected) and any(row[-1] for row in expected)
    assert_same_rows(identity.golden_customers(spark, folder).collect(), expected)


def test_learned_matching_recovers_held_out_ids(spark, tables):
    linked = (
        identity.learned_customer_matching(spark, tables)
        .toPandas()
        .set_index("source_row")
    )
    crm = (
        load_crm_with_companies(tables)
        .set_index("source_row")
        .assign(learned=linked.company_row)
    )
    assert sorted(linked.index) == sorted(crm.index)
    assert linked.match_probability.dropna().between(0, 1).all()

    def get_matching_pairs(*keys: str) -> set[tuple[int, int]]:
        groups = crm.groupby(list(keys)).indices.values()
        return {
            (crm.index[a], crm.index[b])
            for group in groups
            for a in group
            for b in group
            if a < b
        }

    predicted_pairs = get_matching_pairs("learned")
    same_id_pairs = get_matching_pairs("id_key")
    assert len(predicted_pairs & same_id_pairs) >= 0.9 * len(same_id_pairs)

    # A link counts as a true positive if shared IDs, shared names or names one edit apart also connect the two rows.
    row_by_name = (
        crm.reset_index().set_index(["country", "name_key"]).source_row.to_dict()
    )
    typo_pairs = [
        (row_by_name[country, a], row_by_name[country, b])
        for country, a, b in rows(
            identity.similar_customer_names(spark, tables), "country", "key_a", "key_b"
        )
    ]
    crm["related"] = crm.index.map(
        find_connected_components([*crm.company_row.items(), *typo_pairs])
    )
    assert len(predicted_pairs & get_matching_pairs("related")) >= 0.95 * len(
        predicted_pairs
    )
    assert sum(crm.learned[a] == crm.learned[b] for a, b in typo_pairs) >= 0.9 * len(
        typo_pairs
    )


def test_matching_links_cross_country_and_non_adjacent_records_but_not_on_placeholder_name_alone(
    spark, tables
):
    base_attrs = {
        "industry": "Ore",
        "segment": "Retail",
        "account_owner": "Ann",
        "contract_tier": "Gold",
        "country": "Ur",
    }
    other_attrs = {
        "industry": "Toys",
        "segment": "Public",
        "account_owner": "Bo",
        "contract_tier": "Tin",
        "country": "Ur",
    }
    cross_country_records = [
        base_attrs | {"customer_name": "Roaming Ltd", "country": country}
        for country in "ABCD"
    ]
    # When sorted by signup date, an unrelated record with the same placeholder name separates the two true matches.
    interleaved_records = [
        base_attrs,
        other_attrs | {"signup_date": "2001-01-01"},
        base_attrs | {"signup_date": "2002-02-02"},
    ]
    extra_records = [
        *cross_country_records,
        *(
            {"customer_name": "Test Account", "employee_count": "77777"} | record
            for record in interleaved_records
        ),
    ]
    extra_records += [
        {"customer_name": "Test Account"} | dict.fromkeys(base_attrs, str(n))
        for n in range(30)
    ]
    crm = make_export_df(
        spark,
        CUSTOMERS,
        [
            record | {"source_row": -n}
            for n, record in enumerate(extra_records, start=1)
        ],
    )
    linked = link_customers(Warehouse(spark, tables).raw_customers.union(crm)).where(
        "source_row < 0"
    )
    assert [
        row.company_size for row in linked.orderBy(-linked.source_row).collect()
    ] == [4] * 4 + [2, 1, 2] + [1] * 30


def test_matching_links_renamed_company_among_many_with_same_signup_date(spark, tables):
    # Synthetic companies. The non-matches share both attribute blocks and sort between the old and new names.
    shared_attrs = {"signup_date": "2020-01-01", "industry": "Ore", "segment": "Retail"}
    company = shared_attrs | {
        "employee_count": "77777",
        "account_owner": "Ann",
        "contract_tier": "Gold",
        "country": "Ur",
    }
    extra_records = [
        company | {"customer_name": name}
        for name in ("Aardvark Mining", "Zenith Metals")
    ]
    for n in range(80):
        unique_attrs = dict.fromkeys(
            ["country", "contract_tier", ("employee_count", "account_owner")[n % 2]],
            str(n),
        )
        extra_records.append(company | unique_attrs | {"customer_name": f"M{n}"})
    crm = make_export_df(
        spark,
        CUSTOMERS,
        [
            record | {"source_row": -n}
            for n, record in enumerate(extra_records, start=1)
        ],
    )
    linked = link_customers(Warehouse(spark, tables).raw_customers.union(crm)).where(
        "source_row in (-1, -2)"
    )
    renamed, original = linked.orderBy("source_row").collect()
    assert (original.best_match_row, renamed.best_match_row) == (
        -2,
        -1,
    ) and original.company_row == renamed.company_row


def test_tiling_covers_all_block_pairs_and_adds_two_pairs_per_duplicate(spark):
    # Synthetic data: 40 records with the same name, plus 100 duplicates of the first.
    records = [
        {"customer_name": "Acme", "employee_count": str(n * (n < 40)), "source_row": n}
        for n in range(140)
    ]
    crm = make_export_df(spark, CUSTOMERS, records)
    tiled_pairs = sorted(
        match_probabilities(crm, MatchingConfig(tile_size=7)).collect()
    )
    expected = [
        *combinations(range(40), 2),
        *((row, duplicate) for row in (0, 1) for duplicate in range(40, 140)),
    ]
    assert [(pair.row_a, pair.row_b) for pair in tiled_pairs] == sorted(expected)
    assert tiled_pairs == sorted(match_probabilities(crm).collect())


def test_learned_matching_preserves_all_edge_case_rows(spark, odd_tables):
    linked = identity.learned_customer_matching(spark, odd_tables).toPandas()
    assert sorted(linked.source_row) == sorted(
        run_sql_to_pandas("name_keys", odd_tables).source_row
    )
    assert (
        linked.groupby("company_row").source_row.transform("size")
        == linked.company_size
    ).all()
    assert linked.dropna(subset="best_match_row").match_probability.between(0, 1).all()
