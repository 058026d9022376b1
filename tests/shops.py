"""Synthetic event logs for the tests, including deliberately malformed lines."""

import csv
import io
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartpath.schema import Table
from cartpath.sources.inputs import INPUTS, STORE_EVENTS
from cartpath.sources.literals import create_local_dataframe

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The last two of each list sort one way by code point and the other way in UTF-16.
EDGE_CASE_CATEGORY_CODES = (
    None,
    "",
    "Uncategorized",
    "null",
    ".",
    "a..b",
    "toys ",
    "Toys",
    'a,"b"',
    "～.x",
    "\U0001f9f8.x",
)
EDGE_CASE_BRANDS = (
    None,
    "",
    "Unknown",
    "null",
    " ",
    "café",
    "café",
    "～",
    "\U0001f9f8",
)
EDGE_CASE_PRICES = (
    0.0,
    -0.0,
    -4.99,
    0.01,
    25.0,
    25.01,
    50.0,
    100.0,
    250.0,
    500.0,
    1000.0,
    1000.01,
)
INVALID_EVENT_TYPES = ("wishlist", "View", "purchase ", "")
DAYS = (
    datetime(2019, 9, 29),
    *(datetime(2019, 10, day) for day in (5, 6, 7, 15, 23, 31)),
    *(datetime(2019, 11, day) for day in (1, 2, 10, 11, 28, 30)),
    datetime(2019, 12, 31),
)


class Event(NamedTuple):
    event_time: datetime
    event_type: str
    product_id: int = 1
    category_id: int = 10
    category_code: str | None = "home.lamps"
    brand: str | None = "lumo"
    price: float = 20.0
    user_id: int = 100
    user_session: str | None = "a"


def make_event(time: str, event_type: str, **overrides: object) -> Event:
    """Create an event in 2019 from a time string such as "10-01 09:30"."""
    return Event(datetime.fromisoformat(f"2019-{time}"), event_type, **overrides)


def create_events_df(spark: SparkSession, events: Iterable[Event]) -> DataFrame:
    return create_local_dataframe(spark, events, STORE_EVENTS.ddl)


def write_parquet(path: Path, table: Table, rows: Iterable[Sequence]) -> None:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in table.dtypes])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_input_dataset(
    data_dir: Path,
    log=(),
    feed=(),
    lines=(),
    filters=(),
    experiments=(),
    assignments=(),
) -> str:
    """Write all input tables to a directory and return its path. All tables except the log get row numbers."""
    write_parquet(data_dir / f"{STORE_EVENTS.name}.parquet", STORE_EVENTS, log)
    for table, rows in zip(
        INPUTS[1:], (feed, lines, filters, experiments, assignments), strict=True
    ):
        write_parquet(
            data_dir / f"{table.name}.parquet",
            table,
            ((row_id, *row) for row_id, row in enumerate(rows)),
        )
    return str(data_dir)


def write_edge_case_dataset(data_dir: Path) -> str:
    """Write a dataset dense enough to exceed every report's thresholds and produce every kind of tie."""
    rng = random.Random(1)
    log = generate_events(rng, n_visits=8500)
    log += [
        _make_tied_event(event)
        for event in log
        if event.product_id < 24 and event.user_session
    ]
    other_inputs = (
        generate_feed_records(rng, log, 300),
        _generate_export_lines(rng),
        _generate_filters(rng),
        *_generate_experiments(rng, log),
    )
    return write_input_dataset(data_dir, log, *other_inputs)


def generate_events(rng: random.Random, n_visits: int) -> list[Event]:
    """Generate visits of a few products each. About 5% are crawler traffic; some have a shared or missing session ID."""
    events = []
    for visit in range(n_visits):
        user_id = rng.randrange(n_visits // 3 + 1)
        session_id = f"s{visit}"
        if rng.random() < 0.05:
            user_id, session_id = -(2**63), "crawler"
        elif rng.random() < 0.06:
            session_id = rng.choice(
                [None, "", f"s{rng.randrange(n_visits)}", f"s{rng.randrange(n_visits)}"]
            )
        start_time = rng.choice(DAYS) + timedelta(minutes=rng.randrange(0, 24 * 60, 10))
        for product_id in rng.choices(range(72), k=rng.choice([1, 1, 2, 3, 5, 8, 12])):
            base_event = Event(
                start_time,
                "view",
                product_id,
                product_id % 24,
                _category_code(product_id),
                _brand_name(product_id),
                product_id**2 / 4,
                user_id,
                session_id,
            )
            steps = ["view"] * rng.choice([0, 1, 1, 2, 3])
            steps += ["cart"] * (rng.random() < 0.55) + ["purchase"] * (
                rng.random() < 0.1 + product_id % 7 / 15
            )
            events += [
                _randomize_event(rng, base_event._replace(event_type=step))
                for step in steps
            ]
    return events + rng.choices(events, k=len(events) // 30)


def generate_feed_records(
    rng: random.Random, log: list[Event], n_visits: int
) -> list[tuple]:
    """Generate new, missed and redelivered events, prefixed with arrival time. Some arrive exactly at the lateness limit."""
    events = generate_events(rng, n_visits) + rng.choices(log, k=n_visits if log else 0)
    delays = [timedelta(seconds=2)] * 6 + [
        timedelta(hours=hours) for hours in (-30, 3, 24, 24.001, 900)
    ]
    return [
        (event.event_time + rng.choice(delays), *event)
        for event in events + events[::9]
    ]


def csv_line(values: Iterable[object]) -> str:
    buffer = io.StringIO()
    fields = (
        f"{value:%Y-%m-%d %H:%M:%S} UTC" if isinstance(value, datetime) else value
        for value in values
    )
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _category_code(product_id: int) -> str:
    return f"dept{product_id % 4}.shelf{product_id % 12}.bin{product_id % 24}"


def _brand_name(product_id: int) -> str:
    return f"brand{product_id % 18}"


def _randomize_event(rng: random.Random, base_event: Event) -> Event:
    """Shift the event up to about two hours into the visit and occasionally inject edge-case values."""
    offset_minutes = {"view": 0, "cart": 1, "purchase": 2}[
        base_event.event_type
    ] + rng.choice([0, 0, 1, 2, 3, 60, 61, 120])
    event = base_event._replace(
        event_time=base_event.event_time + timedelta(minutes=offset_minutes)
    )
    edge_cases = {
        "category_code": EDGE_CASE_CATEGORY_CODES,
        "brand": EDGE_CASE_BRANDS,
        "price": EDGE_CASE_PRICES,
        "event_type": INVALID_EVENT_TYPES,
        "category_id": (2**63 - 1, 2**63 - 2),
        "event_time": (event.event_time + timedelta(microseconds=250),),
    }
    return event._replace(
        **{
            name: rng.choice(values)
            for name, values in edge_cases.items()
            if rng.random() < 0.03
        }
    )


def _make_tied_event(event: Event) -> Event:
    """Copy the event to a different product, category and brand so that their metrics tie exactly."""
    return event._replace(
        product_id=event.product_id + 2**62,
        category_code=event.category_code
        and f"twin{event.product_id % 2}.{event.product_id // 6}",
        brand=event.brand and f"twin{event.product_id % 8}",
    )


def _generate_export_lines(rng: random.Random) -> list[tuple[str, str]]:
    columns_by_file = {
        "plain.csv": Event._fields,
        "b 100%+ü/re=ordered.csv": ("note", *reversed(Event._fields)),
        "unbranded.csv": tuple(name for name in Event._fields if name != "brand"),
        "unpriced.csv": tuple(name for name in Event._fields if name != "price"),
    }
    lines = [
        (file_name, csv_line(columns)) for file_name, columns in columns_by_file.items()
    ] + [("header.csv", "event_time,price")]
    for event in generate_events(rng, n_visits=250):
        file_name, columns = rng.choice(list(columns_by_file.items()))
        line = csv_line(getattr(event, column, "x") for column in columns)
        offset = rng.randrange(len(line))
        malformed_lines = (
            "",
            csv_line(columns),
            line[:offset],
            line + ",",
            f'{line[:offset]}"{line[offset:]}',
            line.replace("-1", "-2"),
        )
        lines.append(
            (file_name, rng.choice(malformed_lines) if rng.random() < 0.1 else line)
        )
    return lines


def _generate_filters(rng: random.Random) -> list[tuple]:
    days = (None, None, date(2019, 10, 6), date(2019, 11, 1), date(2030, 1, 1))
    choices = (
        (
            None,
            None,
            "nowhere",
            _category_code(1),
            _category_code(2),
            *EDGE_CASE_CATEGORY_CODES,
        ),
        (None, None, None, None, "", "nobody", _brand_name(1), _brand_name(2), " "),
        (None, None, "", "Free ($0)", "$0-25", "$1000+", "$5"),
        days,
        days,
    )
    return [tuple(map(rng.choice, choices)) for _ in range(300)]


def _generate_experiments(
    rng: random.Random, log: list[Event]
) -> tuple[list[tuple], list[tuple]]:
    """Generate experiments and assignments, including unknown experiment IDs, boundary timestamps and conflicts."""
    experiments = [
        ("ranking", None, DAYS[0], None, 0.5),
        ("checkout", "", DAYS[2], DAYS[9], 0.3),
        ("ranking", _category_code(1), DAYS[1], DAYS[-1], 1.0),
        ("checkout", "nowhere", DAYS[1], None, 0.0),
        ("banner", None, DAYS[1], None, 0.5),
        ("ranking", None, datetime(2030, 1, 1), None, 0.5),
    ]
    arms = ["control", "treatment"] * 20 + [None, "", "Control"]
    assignments = [
        (
            rng.randrange(7),
            event.user_id,
            rng.choice(arms),
            rng.choice([event.event_time, rng.choice(DAYS)]),
        )
        for event in rng.choices(log, k=3000)
    ]
    return experiments, assignments + assignments[::7]
