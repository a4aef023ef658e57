"""Input tables covering edge cases. All stores, values and malformed lines are synthetic test data."""

import math
import random
from datetime import date, datetime, time, timedelta

from tests.support import make_raw_file, make_report, store

# The history ends on a leap day and spans both daylight saving time transitions.
LAST_DAY = date(2024, 2, 29)
BIG_ID = 2**53 + 1
MAX_INT = 2**31 - 1

NULL_AND_NON_FINITE = (None, math.nan, math.inf, -math.inf)
EDGE_CASE_HOLIDAYS = (None, "", "a", "b", "c", "A", " a", "0.0", "nan", "ä")
SOURCES = ("incumbent", "Incumbent", ' plan, "b" ', "", "two\nlines")

SALES_HEADER = (
    "Store,DayOfWeek,Date,Sales,Customers,Open,Promo,StateHoliday,SchoolHoliday"
)
STORE_HEADER = (
    "Store,StoreType,Assortment,CompetitionDistance,CompetitionOpenSinceMonth,CompetitionOpenSinceYear,"
    "Promo2,Promo2SinceWeek,Promo2SinceYear,PromoInterval"
)


def make_input_tables() -> dict[str, list[dict]]:
    """Generate rows for all six input tables. The output is deterministic except for the report IDs."""
    rng = random.Random(7)
    return {
        "store_days": _with_duplicates(rng, _make_reports(rng)),
        "store_master": _make_stores(),
        "planned_days": _with_duplicates(rng, _make_plans(rng)),
        "forecast_log": _with_duplicates(rng, _make_forecasts(rng)),
        "sales_files": _make_sales_files(),
        "store_files": _make_store_files(),
    }


def _date_range(start_days_ago: int, end_days_ago: int = 0) -> list[date]:
    return [
        LAST_DAY - timedelta(days=days_ago)
        for days_ago in range(start_days_ago, end_days_ago - 1, -1)
    ]


def _maybe_edge_case(
    rng: random.Random, default, edge_cases, probability: float = 0.04
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 20)
    rng.shuffle(all_rows)
    return all_rows


def _make_noisy_report(rng: random.Random, store_id: int, sale_date: date) -> dict:
    is_open = int(sale_date.isoweekday() < 7)
    promo = int(sale_date.toordinal() % 14 < 5)
    amount = is_open * round(
        (900 + 170 * (store_id % 7)) * (1 + promo / 2) * rng.uniform(0.9, 1.1), 2
    )
    delay = timedelta(
        hours=_maybe_edge_case(rng, rng.uniform(-4, 4), (5, 5.001, 30, 2000), 0.1)
    )
    return make_report(
        store_id,
        sale_date,
        _maybe_edge_case(rng, amount, (*NULL_AND_NON_FINITE, 0.0, -250.5, 33.3)),
        day_of_week=_maybe_edge_case(rng, sale_date.isoweekday(), (None, 0, 3, 8, -1)),
        customers=_maybe_edge_case(
            rng, int(amount / rng.uniform(8, 11)), (None, 0, -3)
        ),
        is_open=_maybe_edge_case(rng, is_open, (None, 0, 1, 2)),
        promo=_maybe_edge_case(rng, promo, (None, 2)),
        state_holiday=_maybe_edge_case(rng, "0", EDGE_CASE_HOLIDAYS, 0.15),
        school_holiday=_maybe_edge_case(rng, 0, (None, 1, 10), 0.15),
        received_at=datetime.combine(sale_date + timedelta(days=1), time()) + delay,
    )


def _make_reports(rng: random.Random) -> list[dict]:
    store_dates = {
        1: _date_range(400) + [LAST_DAY - timedelta(days=3)] * 600,
        2: _date_range(400, 200) + _date_range(120),
        3: _date_range(400, 100),
        4: _date_range(4),
        5: [sale_date for sale_date in _date_range(400) if rng.random() < 0.8],
        -6: _date_range(150),
        BIG_ID: _date_range(130),
        9: _date_range(55),
    }
    rows = [
        _make_noisy_report(rng, store_id, sale_date)
        for store_id, dates in store_dates.items()
        for sale_date in dates
    ]
    corrections = [
        _make_noisy_report(rng, row["store_id"], row["sale_date"])
        for row in rng.sample(rows, 300)
    ]
    constant_sales = [
        make_report(7, sale_date, 1234.1, customers=7) for sale_date in _date_range(120)
    ]
    null_dates = set(_date_range(45, 10))
    sparse_sales = [
        make_report(8, d, None if d in null_dates else 500.0 + d.day, customers=None)
        for d in _date_range(130)
    ]
    refunds = [
        make_report(10, sale_date, -40.0, customers=0) for sale_date in _date_range(12)
    ]
    never_open = [
        make_report(11, LAST_DAY, None, is_open=0, customers=None, promo=None)
    ]
    return rows + corrections + constant_sales + sparse_sales + refunds + never_open


def _make_stores() -> list[dict]:
    def make_promo2(week, year, months):
        return {
            "promo2": 1,
            "promo2_since_week": week,
            "promo2_since_year": year,
            "promo_interval": months,
        }

    return [
        store(1, competition_distance=0.0, **make_promo2(14, 2023, "Mar,Jun,Sept,Dec")),
        store(
            2,
            store_type="b",
            competition_distance=math.nan,
            **make_promo2(None, 2024, "Feb, May,Aug,Nov"),
        ),
        store(
            3,
            store_type="",
            assortment=" a",
            competition_since_year=None,
            **make_promo2(1, None, "missing"),
        ),
        store(
            4,
            store_type=None,
            competition_distance=-1.0,
            **make_promo2(MAX_INT, 2020, "Jan,Apr,Jul,Oct"),
        ),
        store(
            5,
            assortment="c",
            competition_distance=75.5,
            competition_since_month=None,
            **make_promo2(-3, 1, None),
        ),
        store(
            7,
            store_type="B",
            competition_since_year=-MAX_INT,
            **make_promo2(1, MAX_INT, "Feb,May,Aug,Nov"),
        ),
        store(
            8,
            store_type="d",
            competition_since_year=2030,
            **make_promo2(1, 0, "Jan," * 300 + "Feb"),
        ),
        store(9, assortment=None, competition_distance=math.inf, promo2=None),
        store(
            BIG_ID,
            store_type='c,"x"',
            competition_distance=-0.5,
            **make_promo2(53, 2023, "Jan,Feb"),
        ),
        store(99),
    ]


def _make_plans(rng: random.Random) -> list[dict]:
    plan_keys = [
        (store_id, plan_date)
        for store_id in (1, 2, 3, 4, 7, 11, 99)
        for plan_date in _date_range(90, -45)
    ]
    sampled_keys = [key for key in plan_keys if rng.random() < 0.9] + rng.sample(
        plan_keys, 200
    )
    return [
        {
            "plan_id": plan_id,
            "store_id": store_id,
            "plan_date": plan_date,
            "is_open": _maybe_edge_case(
                rng, int(plan_date.isoweekday() < 7), (None, 0, 1, 2), 0.3
            ),
            "promo": rng.choice((None, 0, 0, 1)),
            "state_holiday": _maybe_edge_case(rng, "0", EDGE_CASE_HOLIDAYS, 0.3),
            "school_holiday": rng.choice((None, 0, 1)),
            "approved_at": datetime(2023, 11, 1),
        }
        for plan_id, (store_id, plan_date) in enumerate(sampled_keys)
    ]


def _make_forecasts(rng: random.Random) -> list[dict]:
    noisy_rows = [
        (
            source,
            store_id,
            target_date,
            _maybe_edge_case(
                rng, rng.uniform(800, 2200), (*NULL_AND_NON_FINITE, 0.0, -9.5, 1e7), 0.1
            ),
        )
        for source in SOURCES
        for store_id in (1, 2, 4, 5, 7, 8, 10, BIG_ID, 99)
        for target_date in _date_range(100 if source in SOURCES[:3] else 20, -5)
        if rng.random() < (0.95 if source == "incumbent" else 0.3)
    ]
    perfect_rows = [
        ("perfect", 7, target_date, 1234.1) for target_date in _date_range(50)
    ]
    single_rows = [
        ("single", 7, LAST_DAY, 1000.0),
        ("unusable", 7, LAST_DAY + timedelta(days=1), math.nan),
    ]
    columns = ("model_name", "store_id", "target_date", "predicted")
    return [
        dict(zip(columns, row), issued_at=datetime(2023, 11, 1))
        for row in noisy_rows + perfect_rows + single_rows
    ]


def _make_sales_files() -> list[dict]:
    malformed_lines = [
        "1,5,01/03/2024,5,5,1,0,0",
        "1,5,01/03/2024,5,5,1,0,0,0,0",
        '1,5,01/03/2024,"5,5,1,0,0,0',
        '1,5,01/03/2024, "5",5,1,0,0,0',
        " ",
        SALES_HEADER,
        "1.5,5,nonsense,x,5,1,0,0,0",
        "NA,5,01/03/2024,5,5,1,0,0,0",
        "1234567890123456789,5,01/03/2024,5,5,1,0,0,0",
        *[
            f"1,x,{text},5,5,1,0,0,0"
            for text in (
                "29/02/2023",
                "1/1/1899",
                "2024-3-1",
                "1/3-2024",
                "2024/03/01",
                "",
            )
        ],
        *[
            f"1,5,01/03/2024,{text},5,1,0,0,0"
            for text in ("1e3", "+5", ".5", "5.", "inf", "٥", "\t5")
        ],
        "1,2147483648,01/03/2024,5,5,1,0,0,0",
        "1,5,01/03/2024,5,5.01,1,0,0,0",
    ]
    reordered_header = '\N{BOM}"Date", Sales ,Remark,Store,Sales,Open,Promo,DayOfWeek,Customers,StateHoliday,SchoolHoliday'
    return [
        make_raw_file(
            -1,
            f"{SALES_HEADER}\n1,5,01/03/2024,1,1,1,0,0,0\n7,4,29.2.2024,1234.10,7.0,1,0,0,0\n",
        ),
        make_raw_file(
            1,
            "\n".join(
                [
                    SALES_HEADER,
                    *malformed_lines,
                    "",
                    "2,1,4-9-2023,77.5,NA,1.00,N/A, A ,null",
                ]
            ),
        ),
        make_raw_file(
            2,
            f'{reordered_header}\r\n2024-03-01," 9.5 ","a, ""b""",1,junk,1,0,5,3,"x""y",0\r\n\r\n',
        ),
        make_raw_file(
            3,
            f"{SALES_HEADER}\n12,5,1/3/2024,-0.5,,,,,\n12,5,1/3/2024,8,,,,,\n5,1,1/1/1900,-0,-0.0,1,0,nan,0",
        ),
        make_raw_file(
            4,
            f"{SALES_HEADER}\n7,3,28/02/2024,,7,1,0,0,0\n1,5,02/03/2024,5,5,1,0,0,0\r",
        ),
        make_raw_file(5, SALES_HEADER),
        make_raw_file(6, None),
        make_raw_file(7, ""),
        make_raw_file(
            8, f"{SALES_HEADER.replace(',', ';')}\n1;5;01/03/2024;5;5;1;0;0;0"
        ),
        make_raw_file(
            9,
            f"{SALES_HEADER.replace('Promo', 'promo').replace('Date,', '')}\n1,5,5,5,1,0,0,0",
        ),
        make_raw_file(10, f'{SALES_HEADER},Re"mark\n1,5,01/03/2024,5,5,1,0,0,0,x'),
        make_raw_file(11, f"\n{SALES_HEADER}\n1,5,01/03/2024,5,5,1,0,0,0"),
    ]


def _make_store_files() -> list[dict]:
    lines = [
        "99,a,a,1000,1,2020.0,0,,,",
        "99,a,a,1000.0,1,2020,0,NULL,junk,NA",
        '1,a,b,0,1,2020,1,14.5,2023,"Mar,Jun,Sept,Dec"',
        '50,c, c ,12.5,,,1,7,2021," Jan, Apr "',
        "50,c,c,12.5,,,0,,,",
        "51,c,c,far,,,0,,,",
        "52,c,c,1,1.5,,0,,,",
        ",c,c,1,,,0,,,",
        "53,c,c,1,,,1,7,2021,Jan,Apr",
    ]
    return [
        make_raw_file(1, "\n".join([STORE_HEADER, *lines])),
        make_raw_file(
            2,
            f'{STORE_HEADER}\r\n2,b,a,NaN,1,2020,1,,2024,"Feb, May,Aug,Nov"\r\n50,d,c,1,,,0,,,\r\n',
        ),
        make_raw_file(3, f"{STORE_HEADER.replace('Assortment,', '')}\n3,a,1,,,0,,,"),
        make_raw_file(4, None),
    ]
