from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations_with_replacement, product

import pytest

from mirante.operators import keyed, sequence
from mirante.plans.sales import loads, reports
from mirante.plans.sales.build import REJECTED_ORDER_LINES, build_star
from mirante.plans.sales.dimensions import (
    apply_changes,
    change_channels,
    change_products,
)
from mirante.plans.sales.star import (
    CHANNELS,
    DATES,
    FACTS,
    PRODUCTS,
    Calendar,
    Star,
    open_warehouse,
)
from mirante.sources.schemas import DIMENSION_CHANGES
from mirante.sources.store import Store
from mirante.sources.tables import conform_to_schema, read_table
from tests.awkward import EdgeCaseGenerator
from tests.by_hand import sales as by_hand
from tests.support import (
    SimulatedCrash,
    arrow_table,
    assert_same_rows,
    get_executed_plan,
    read_rows,
    collect_rows,
    crash_before_publish,
    write_tables,
)

OPENED = date(2021, 1, 1)
CHANGED = date(2026, 1, 10)


@pytest.fixture
def source(spark, tmp_path):
    return write_tables(
        tmp_path / "source",
        dim_produto=[(1, 100, "Mouse", "Acessórios", OPENED, None, True)],
        dim_cliente=[{"sk_cliente": 1, "id_cliente": 200, "nome": "D'Ávila"}],
        dim_canal=[(1, 300, "Loja", "Sul", None)],
        fato_venda=[(1, 1, 1, 1, 1, Decimal(10))],
        dim_alteracoes=[
            (1, "produto", 100, "Mouse", "Outros", None, None, CHANGED),
            (2, "produto", 100, "Mouse", "Periféricos", None, None, CHANGED),
            (3, "canal", None, None, None, 300, "Norte", CHANGED),
        ],
        venda_carga=[
            (1, 100, 200, 300, OPENED, 9, Decimal(99)),
            (2, 100, 200, 300, CHANGED, None, Decimal(99)),
            (3, 100, 200, 300, CHANGED, 2, Decimal(20)),
            (4, 100, 200, 300, CHANGED, 9, Decimal(99)),
        ],
    )


def assert_matches_sequential_changes(
    spark, spark_fn, reference_fn, table_name, dimension, changes
):
    dimension = arrow_table(table_name, dimension)
    changes = arrow_table("dim_alteracoes", changes)
    actual_df = spark_fn(
        spark.createDataFrame(dimension), spark.createDataFrame(changes)
    )
    assert_same_rows(
        actual_df, reference_fn(dimension.to_pylist(), changes.to_pylist())
    )


def test_all_short_product_change_sequences_match_reference(spark):
    states = list(product(["a", "b", None], repeat=2))
    initial_state_pairs = [
        pair for pair in combinations_with_replacement(states, 2) if "b" not in pair[0]
    ]
    cases = [*product(initial_state_pairs, product(states, repeat=2))]
    cases += product([[("a", "a")], [("a", None)]], product(states, repeat=4))
    products, changes = [], []
    for product_id, (active_states, updates) in enumerate(cases):
        for state in active_states:
            products.append((len(products), product_id, *state, OPENED, None, True))
        for day_offset, state in enumerate(updates):
            changes.append(
                (
                    len(changes),
                    "produto",
                    product_id,
                    *state,
                    None,
                    None,
                    CHANGED + timedelta(day_offset),
                )
            )
    assert_matches_sequential_changes(
        spark, change_products, by_hand.products_after, "dim_produto", products, changes
    )


def test_product_changes_with_hot_keys_match_reference(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(sequence, "HOT_KEY_ROWS", 20)
    generator = EdgeCaseGenerator(seed=5)
    changes = [
        (change_id, "produto", change_id % 3 + 1, *rest)
        for change_id, _, _, *rest in generator.dim_alteracoes()
    ]
    products = [
        (key, key, "a", category, OPENED, None, True)
        for key, category in enumerate(["a", "b", None], 1)
    ]
    assert_matches_sequential_changes(
        spark, change_products, by_hand.products_after, "dim_produto", products, changes
    )


def test_product_with_many_versions_uses_skew_join(spark, large_joins):
    versions_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id AS sk_produto",
        "if(id % 3 = 0, 0, id) AS id_produto",
        "'old' AS nome",
        "true AS ativo",
    )
    changes_df = spark.range(5).selectExpr(
        "id AS alteracao_id", "id AS id_produto", "'new' AS nome"
    )
    updated_df = change_products(
        conform_to_schema(versions_df, PRODUCTS.schema, fill_missing=True),
        conform_to_schema(changes_df, DIMENSION_CHANGES, fill_missing=True),
    )
    assert len(updated_df.collect()) == 60_004
    assert "skew=true" in get_executed_plan(updated_df)


def test_all_short_channel_change_sequences_match_reference(spark):
    channels, changes = [], []
    region_sequences = (
        regions
        for length in range(1, 6)
        for regions in product(["a", "b", None], repeat=length)
    )
    for channel_id, (initial_region, *updates) in enumerate(region_sequences):
        channels.append((channel_id, channel_id, "Loja", initial_region, "before"))
        for region in updates:
            changes.append(
                {
                    "alteracao_id": len(changes),
                    "dimensao": "canal",
                    "id_canal": channel_id,
                    "regiao": region,
                }
            )
    assert_matches_sequential_changes(
        spark, change_channels, by_hand.channels_after, "dim_canal", channels, changes
    )


def test_only_new_changes_are_applied(spark, source, store):
    store = open_warehouse(spark, source, store.path)
    changes_df = read_table(spark, source, "dim_alteracoes")
    for batch_df in (changes_df.where("alteracao_id = 1"), changes_df, changes_df):
        apply_changes(store, batch_df)
    assert_same_rows(
        store.read(PRODUCTS).drop("id_produto", "nome"),
        [
            (1, "Acessórios", OPENED, CHANGED, False),
            (2, "Outros", CHANGED, CHANGED, False),
            (3, "Periféricos", CHANGED, None, True),
        ],
    )
    assert collect_rows(store.read(CHANNELS)) == [(1, 300, "Loja", "Norte", "Sul")]


@pytest.mark.parametrize(
    "broadcast_keys", [keyed.BROADCAST_KEYS, 0], ids=["small feed", "large feed"]
)
def test_sales_load_is_idempotent(spark, source, store, monkeypatch, broadcast_keys):
    monkeypatch.setattr(keyed, "BROADCAST_KEYS", broadcast_keys)
    store = open_warehouse(spark, source, store.path)
    sales_df = read_table(spark, source, "venda_carga")
    first_load = loads.load_sales(store, sales_df)
    second_load = loads.load_sales(store, sales_df)
    assert (first_load.inserted, first_load.duplicate, first_load.rejected) == (1, 2, 1)
    assert (second_load.inserted, second_load.duplicate, second_load.rejected) == (
        0,
        3,
        1,
    )
    assert_same_rows(store.read(FACTS).select("quantidade"), [(1,), (2,)])
    assert collect_rows(store.read(loads.REJECTED_SALES), "carga_id") == [(2,)]


@pytest.mark.parametrize("step", [3, 4])
def test_refresh_retried_after_crash_matches_uninterrupted_run(
    spark, source, store, monkeypatch, step
):
    crash_before_publish(monkeypatch, step)
    with pytest.raises(SimulatedCrash):
        loads.refresh_warehouse(spark, source, store.path)
    summary_df = loads.refresh_warehouse(spark, source, store.path)
    assert_same_rows(
        summary_df,
        [("Acessórios", 2021, 10, 1, 1, 0), ("Periféricos", 2026, 20, 2, 1, 1)],
    )
    assert [
        Store(spark, store.path).read(table).count() for table in (PRODUCTS, DATES)
    ] == [3, 4017]
    assert collect_rows(spark.table(reports.PRODUCT_CHANNEL_VIEW)) == [
        ("Mouse", "Loja", 30, 3)
    ]


def test_duplicate_check_prunes_fact_partitions_to_incoming_months(
    spark, source, store, monkeypatch
):
    def not_yet_stored_spy(incoming, stored, *args, **kwargs):
        plans.append(get_executed_plan(stored))
        return keyed.not_yet_stored(incoming, stored, *args, **kwargs)

    plans = []
    store = open_warehouse(spark, source, store.path)
    monkeypatch.setattr(loads, "not_yet_stored", not_yet_stored_spy)
    late_arriving_df = read_table(spark, source, "venda_carga").where("carga_id = 1")
    assert loads.load_sales(store, late_arriving_df).duplicate == 1
    assert "= 202101" in plans[0].partition("PartitionFilters")[2]


def test_incremental_refresh_loads_new_customers_channels_and_products(
    spark, source, store, tmp_path
):
    loads.refresh_warehouse(spark, source, store.path)
    # The first refresh has already assigned product surrogate keys 2 and 3.
    new_rows = {
        "dim_produto": [
            (2, 101, "Cabo", "Cabos", OPENED, None, True),
            (9, 102, "Tela", "Telas", OPENED, None, True),
        ],
        "dim_cliente": [{"sk_cliente": 2, "id_cliente": 201}],
        "dim_canal": [(2, 301, "Site", None, None)],
        "venda_carga": [(5, 101, 201, 301, CHANGED, 1, Decimal(5))],
        "dim_alteracoes": [],
    }
    updated_source = write_tables(
        tmp_path / "grown",
        **{name: read_rows(source, name) + rows for name, rows in new_rows.items()},
    )
    second_summary, third_summary = (
        collect_rows(loads.refresh_warehouse(spark, updated_source, store.path))
        for _ in range(2)
    )
    assert ("Cabos", 2026, 5, 1, 1, 1) in second_summary
    assert_same_rows(third_summary, second_summary)
    products_df = (
        Store(spark, store.path).read(PRODUCTS).select("sk_produto", "id_produto")
    )
    assert_same_rows(products_df, [(1, 100), (2, 100), (3, 100), (9, 102), (10, 101)])


def test_customer_report_is_callable_from_sql(spark, source):
    reports.register_customer_report(Star.from_folder(spark, source))
    expected = [("Acessórios", "Mouse", 2021, 1, 10, 1)]
    assert collect_rows(spark.sql("SELECT * FROM customer_report()")) == expected
    assert (
        collect_rows(spark.sql("SELECT * FROM customer_report(report_year => 2022)"))
        == []
    )
    assert collect_rows(reports.customer_report(spark, "D'Ávila", 2021)) == expected
    assert collect_rows(reports.customer_report(spark, "d'ávila")) == []
    variants_df = reports.customer_report_variants(
        Star.from_folder(spark, source), "D'Ávila", 2022
    )
    assert_same_rows(
        variants_df, [(variant, *expected[0]) for variant in ("all", "customer")]
    )


def test_customer_report_year_filter_is_pushed_down(spark, source, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    reports.register_customer_report(Star.from_folder(spark, source))
    assert "GreaterThanOrEqual(sk_data,366)" in get_executed_plan(
        reports.customer_report(spark, year=2022)
    )


def test_calendar_includes_start_and_end_dates(spark):
    dates_df = Calendar(date(2024, 2, 28), date(2024, 3, 1)).dimension(spark)
    assert collect_rows(dates_df.drop("data_completa")) == [
        (1, 28, 2, 2024),
        (2, 29, 2, 2024),
        (3, 1, 3, 2024),
    ]


def test_build_star_stores_its_own_calendar_and_rejected_rows(spark, tmp_path):
    generator = EdgeCaseGenerator(seed=1)
    orders = list(generator.orders())
    order_key, _, ordered_at = next(row for row in orders if row[1] == 1 and row[2])
    line_items = [(order_key, 1, 9, 7, 2.5, 1.005), (order_key, 2, 404, 7, 1.0, 1.0)]
    tables = {
        name: getattr(generator, name)() for name in ("part", "customer", "supplier")
    }
    store = build_star(
        spark,
        write_tables(tmp_path, orders=orders, lineitem=line_items, **tables),
        str(tmp_path / "star"),
    )
    monthly_sales_df = reports.monthly_sales(Star.from_store(store))
    assert collect_rows(monthly_sales_df) == [
        (ordered_at.year, ordered_at.month, 1, 3, Decimal("1.01"))
    ]
    assert_same_rows(
        store.read(PRODUCTS).select("sk_produto", "id_produto"),
        [(1, -2), (2, 5), (3, 9)],
    )
    assert collect_rows(store.read(REJECTED_ORDER_LINES), "l_partkey") == [(404,)]
