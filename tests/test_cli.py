import logging

import pytest

from cartpath.cli import main
from cartpath.definitions import statement
from cartpath.quality import inspection
from cartpath.sources.inputs import EVENT_FEED
from cartpath.streaming.carts import abandoned_carts
from tests.compare import assert_matches_sql, assert_same_rows
from tests.shops import Event, csv_line, make_event, write_parquet

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(autouse=True)
def restored_log_level():
    """Restore the package log level, which CLI commands set process-wide, so it does not leak into later tests."""
    logger = logging.getLogger("cartpath")
    original_level = logger.level
    yield
    logger.setLevel(original_level)


@pytest.fixture
def exports(tmp_path) -> str:
    events = [
        make_event("10-31 23:50", "view"),
        make_event("11-01 00:05", "cart"),
        make_event("11-01 00:06", "wishlist", brand=None),
    ]
    (tmp_path / "shop.csv").write_text(
        "\n".join(map(csv_line, [Event._fields, *events]))
    )
    return f"--exports={tmp_path}"


def test_exports_to_report_end_to_end(spark, exports, tmp_path, capsys):
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    purchase = make_event("11-01 00:10", "purchase")
    write_parquet(
        tmp_path / "feed.parquet", EVENT_FEED, [(1, purchase.event_time, *purchase)]
    )

    main(["build", exports, warehouse_arg])
    main(["merge", f"--feed={tmp_path}/feed.parquet", warehouse_arg])
    main(["reconcile", warehouse_arg])
    assert "agg_user_metrics" in capsys.readouterr().out

    filter_args = ["--set", "brand=lumo", "--set", "end_date=2019-10-31"]
    main(
        [
            "report",
            "filtered_funnel",
            warehouse_arg,
            *filter_args,
            f"--output={tmp_path}/funnel",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/funnel"), [(1, 1, 1, 100.0, 100.0, 100.0)]
    )

    query = """
        select :label as label, count(*) as n from fact_events
        where price > :least and event_date >= :day and :x is null;
    """
    bind_args = [
        "--text",
        "label=it's -- data",
        "--number",
        "least=19.5",
        "--date",
        "day=2019-11-01",
        "--null",
        "x",
    ]
    main(["sql", query, warehouse_arg, *bind_args])
    assert capsys.readouterr().out == "label,n\nit's -- data,3\n"
    with pytest.raises(SystemExit, match=":x has no value"):
        main(["sql", query, warehouse_arg, *bind_args[:-2]])

    main(["metrics", warehouse_arg, "--set", "agg_brand_metrics.min_views=1"])
    assert "\nlumo,1,1,1,1," in capsys.readouterr().out

    main(["export", warehouse_arg, f"--to={tmp_path}/public"])
    main(["report", "user_segments", f"--warehouse={tmp_path}/public"])
    assert "One-time buyer" in capsys.readouterr().out


def test_end_of_feed_flushes_open_carts(store, tmp_path):
    cart = make_event("12-01 09:00", "cart")
    write_parquet(tmp_path / "feed.parquet", EVENT_FEED, [(1, cart.event_time, *cart)])
    main(
        [
            "stream",
            "abandoned_carts",
            f"--inbox={tmp_path}/*.parquet",
            f"--warehouse={store.root}",
            "--end-of-feed",
        ]
    )
    assert [
        alert.cart_time for alert in abandoned_carts(store.snapshot()).collect()
    ] == [cart.event_time]


def test_experiments_command_builds_readout_from_raw_log(messy_dir, store, tmp_path):
    inputs = {
        "log": "store_events",
        "experiments": "experiments",
        "assignments": "experiment_assignments",
    }
    input_args = (
        f"--{option}={messy_dir}/{name}.parquet" for option, name in inputs.items()
    )
    main(
        [
            "experiments",
            *input_args,
            f"--warehouse={store.root}",
            f"--output={tmp_path}/readout",
        ]
    )
    assert_matches_sql(
        store.spark.read.parquet(f"{tmp_path}/readout"),
        messy_dir,
        statement("experiment_readout"),
    )
    assert store.snapshot().has("experiment_user_outcomes")


def test_inspection_report_aggregates_unlisted_event_types(
    exports, tmp_path, monkeypatch
):
    monkeypatch.setattr(inspection, "LISTED_EVENT_TYPES", 1)
    main(["inspect", exports, f"--report={tmp_path}/report"])
    (report_path,) = tmp_path.glob("report/*.md")
    assert (
        "| 2 others, listed in the table event_types | 2 | 66.667 |  |"
        in report_path.read_text().splitlines()
    )


def test_inspection_report_lists_metrics_columns_event_types_and_category_codes(
    exports, tmp_path
):
    main(["inspect", exports, f"--report={tmp_path}/report"])
    (report_path,) = tmp_path.glob("report/*.md")
    expected_rows = {
        "| total_rows | 3 |",
        "| brand | 6 | string | 1 | 33.3333 | 1 |",
        "| wishlist | 1 | 33.333 | False |",
    }
    assert expected_rows | {"| home.lamps |"} <= set(
        report_path.read_text().splitlines()
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (
            "report rfm_segments --log={0}/store_events.parquet --set size=3",
            "takes limit, not size",
        ),
        (
            "report dimension_funnel --log={0}/store_events.parquet --set dimension=brand",
            "needs value",
        ),
        ("report macro_funnel --warehouse={0}", "holds no tables"),
        ("build --exports={0} --warehouse={0}/warehouse", "holds no CSV files"),
    ],
)
def test_invalid_arguments_exit_with_error(empty_dir, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(arguments.format(empty_dir).split())
