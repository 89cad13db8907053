import json

from mirante.operators.quality import FAILING_ROWS, QualitySuite, not_null
from mirante.operators.structure import TableContract, check_structure
from mirante.sources.store import Table
from tests.support import assert_same_rows, create_df, collect_rows


def test_structure_check_reports_one_result_per_declared_column(spark, store):
    stored_schema = {
        "id": "int",
        "name": "string",
        "year": "string",
        "undeclared": "int",
    }
    rows = [
        (1, "ação", "x", 0),
        (1, None, "x", 0),
        (None, "abc", "x", 0),
        (2, "abcde", "x", 0),
    ]
    store.replace(Table("people"), create_df(spark, stored_schema, rows))
    declared_schema = {"id": "int", "name": "string", "year": "int", "city": "string"}
    contracts = [
        TableContract(
            "keyed",
            Table("people"),
            declared_schema,
            key=["id"],
            text_limits={"name": 4},
        ),
        TableContract("unkeyed", Table("people"), {"id": "int"}),
        TableContract("absent", Table("places"), {"id": "int"}),
    ]
    assert_same_rows(
        check_structure(store, contracts),
        [
            ("keyed", "id", "has_violations", 4, None, 3),
            ("keyed", "name", "has_violations", 4, 5, 1),
            ("keyed", "year", "wrong_type", None, None, None),
            ("keyed", "city", "missing_column", None, None, None),
            ("unkeyed", "id", "ok", 4, None, 0),
            ("absent", "id", "missing_table", None, None, None),
        ],
    )


def test_failing_row_json_preserves_null_fields(spark, store):
    QualitySuite().columns(
        "people",
        create_df(spark, {"id": "int", "name": "string"}, [(1, None)]),
        [not_null("name")],
    ).run(store)
    ((failing_row,),) = collect_rows(store.read(FAILING_ROWS), "failing_row")
    assert json.loads(failing_row) == {"id": 1, "name": None}
