"""A large modelling table, stored as one row per store with each reported column packed in date order.

Lags and rolling statistics dominate a feature table's size but can be recomputed from each store's sales, so features
are derived on read rather than stored. This needs no shuffle, sort or window, and the date range bounds each row's
size. Reports read the daily rows as a DataFrame, while model training reads them as NumPy arrays inside tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import day_arrays, encodings
from tillcast.functions.day_arrays import (
    HISTORY_FEATURE_FUNCTIONS,
    pad_store_series,
    to_float_array,
)
from tillcast.functions.history import HISTORY_ROWS
from tillcast.functions.numeric import total
from tillcast.operators.bulk_days import map_deduplicated_partitions, find_run_starts
from tillcast.operators.features import FEATURES, NULLABLE_FEATURES, with_holiday_code
from tillcast.operators.panel import join_stores
from tillcast.operators.quantiles import CELL_LIMIT, medians_from_counts
from tillcast.sources.schemas import STORE_COLUMNS
from tillcast.sources.workspace import (
    broadcast_if_small,
    materialize,
    disable_arrow_byte_limit,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The packed columns and their element types. Dates are stored as days since the Unix epoch.
DAY_TYPES = {
    "sale_date": "int",
    "sales_amount": "double",
    "customers": "bigint",
    **dict.fromkeys(
        ("day_of_week", "is_open", "promo", "school_holiday", "state_holiday_code"),
        "int",
    ),
}

# Features are derived for about this many store-days at a time, so each chunk fits in the CPU cache.
CHUNK_DAYS = 16_000

_ENTRY_DTYPES = {
    name: np.dtype(
        [
            ("value", {"int": "<i4", "bigint": "<i8", "double": "<f8"}[sql_type]),
            ("missing", bool),
        ]
    )
    for name, sql_type in DAY_TYPES.items()
}

# A double's leading 18 bits give 64 buckets per power of two.
_BUCKET_BITS = 18

# Maps each nullable feature to the cheapest feature to compute that is null on the same rows.
_NULL_SOURCE_COLUMNS = {name: name for name in NULLABLE_FEATURES} | {
    "dow_sin": "day_of_week",
    "dow_cos": "day_of_week",
    "rolling_std_28": "rolling_mean_28",
}

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class StoreHistories:
    """A materialized ``table`` of store attributes and deduplicated days, plus the fill value for null distances."""

    table: DataFrame
    distance_fill: float | None

    @classmethod
    def of(
        cls,
        reports: DataFrame,
        day_count: int,
        stores: DataFrame,
        distance_fill: float | None,
    ) -> StoreHistories:
        """Pack and materialize valid reports for about ``day_count`` store-days. ``stores`` must be unique by ID."""
        projected = with_holiday_code(reports).select(
            "store_id", "report_id", *DAY_TYPES
        )
        schema = ", ".join(
            ["store_id BIGINT", *[f"{name} BINARY" for name in DAY_TYPES]]
        )
        packed = join_stores(
            map_deduplicated_partitions(projected, day_count, _pack, schema),
            broadcast_if_small(stores.select(STORE_COLUMNS)),
        )
        with disable_arrow_byte_limit(reports.sparkSession):
            return cls(
                materialize(
                    packed.withColumns(encodings.store_codes()), long_rows=True
                ),
                distance_fill,
            )

    def days(self, last_n: int | None = None) -> DataFrame:
        """Return feature rows for all days, or each store's ``last_n`` days. Only referenced columns are computed."""
        stores = self.table
        if last_n is not None:
            byte_sizes = {
                name: (last_n + HISTORY_ROWS) * dtype.itemsize
                for name, dtype in _ENTRY_DTYPES.items()
            }
            stores = stores.withColumns(
                {
                    name: F.substring(name, -size, size)
                    for name, size in byte_sizes.items()
                }
            )
        arrays = {
            name: _array_column(partial(_to_list_array, name), name, sql_type)
            for name, sql_type in DAY_TYPES.items()
        }
        arrays |= {
            name: _array_column(
                partial(_derive_feature, name), "sales_amount", "double"
            )
            for name in HISTORY_FEATURE_FUNCTIONS
        }
        last_idx = (F.length("sale_date") / _ENTRY_DTYPES["sale_date"].itemsize).cast(
            "int"
        ) - 1
        first_idx = (
            F.lit(0) if last_n is None else F.greatest(last_idx - last_n + 1, F.lit(0))
        )
        return (
            stores.withColumns(
                {**arrays, "first_place": first_idx, "last_place": last_idx}
            )
            .selectExpr("*", "explode(sequence(first_place, last_place)) AS place")
            .withColumns({name: F.get(name, "place") for name in arrays})
            .withColumn("sale_date", F.date_from_unix_date("sale_date"))
            .withColumns(encodings.competition_fields(self.distance_fill))
            .withColumns(
                {**encodings.recurring_promo_fields(), **encodings.calendar_fields()}
            )
        )


@dataclass(frozen=True)
class TrainDays:
    """Training rows ``before`` a cutoff date: trading days with a non-null longest lag, as in ``holdout.with_split``."""

    histories: StoreHistories
    before: date

    def count(self) -> int:
        """Return the number of training rows."""
        return (
            self._map(_count_train_days, "days BIGINT", features=())
            .agg(total("days"))
            .first()[0]
        )

    def summary(self, with_digest: bool = True) -> DataFrame:
        """Return one row: count, label standard deviation, last date, digest and a null flag per nullable feature.

        Only the digest requires computing every feature. It is null when ``with_digest`` is false.
        """
        null_flags = ", ".join(f"{name} BOOLEAN" for name in NULLABLE_FEATURES)
        schema = f"days BIGINT, mean DOUBLE, variance DOUBLE, last BIGINT, digest BIGINT, {null_flags}"
        variance = "sum(days * (variance + mean * mean)) / sum(days) - pow(sum(days * mean) / sum(days), 2)"
        return self._map(partial(_compute_summaries, with_digest), schema).selectExpr(
            "coalesce(sum(days), 0)",
            f"sqrt(greatest({variance}, 0))",
            "date_from_unix_date(int(max(last)))",
            "bit_xor(digest)" if with_digest else "bigint(NULL)",
            *[f"bool_or({name}) AS {name}" for name in NULLABLE_FEATURES],
        )

    def median_fill(self, features: Sequence[str]) -> dict[str, float]:
        """Return each feature's exact median, or 0 if it has no values."""
        schema = "span BIGINT, cell DOUBLE, low DOUBLE, high DOUBLE, held BIGINT"

        def count_bins(spans: list[tuple[str, float, float, int]]) -> DataFrame:
            return self._map(
                partial(_cells, spans), schema, [name for name, *_ in spans]
            )

        return {
            name: median or 0.0
            for name, median in medians_from_counts(count_bins, features).items()
        }

    def profile(self) -> DataFrame:
        """Return ``null_count``, ``null_rate``, ``mean`` and ``std`` per feature index (``place``)."""
        schema = "place BIGINT, days BIGINT, held BIGINT, low DOUBLE, high DOUBLE, own_mean DOUBLE, variance DOUBLE"
        window = Window.partitionBy("place")
        global_mean = F.try_divide(
            F.expr("sum(held * own_mean)").over(window), F.sum("held").over(window)
        )
        variance = (
            "sum(held * (variance + pow(own_mean - center, 2))) / nullif(sum(held), 0)"
        )
        return (
            self._map(_compute_profiles, schema)
            .withColumn("center", global_mean)
            .groupBy("place")
            .agg(
                F.expr("sum(days - held) AS null_count"),
                F.expr("sum(days - held) / sum(days) AS null_rate"),
                F.expr("if(min(low) = max(high), min(low), max(center)) AS mean"),
                F.expr(f"if(min(low) = max(high), 0, sqrt({variance})) AS std"),
            )
        )

    def map_examples(
        self,
        fill: Mapping[str, float],
        center: Mapping[str, float],
        func: Callable[[Batches], Batches],
        schema: str,
        sample: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Apply ``func`` via ``mapInArrow`` to batches of imputed and centered features, labels and key hashes.

        A ``sample`` of (m, n) keeps about m in n rows, selected by key hash.
        """
        build_examples = partial(_build_examples, dict(fill), dict(center), sample)
        return self._map(
            lambda before, batches: func(build_examples(before, batches)), schema
        )

    def _map(
        self,
        func: Callable[[int, Batches], Batches],
        schema: str,
        features: Sequence[str] = FEATURES,
    ) -> DataFrame:
        distance = encodings.competition_fields(self.histories.distance_fill)[
            "competition_distance"
        ]
        unused_cols = DAY_TYPES.keys() - {
            "sale_date",
            "sales_amount",
            "is_open",
            "day_of_week",
            *features,
        }
        stores = self.histories.table.drop(*unused_cols).withColumn(
            "competition_distance", distance
        )
        return stores.mapInArrow(
            partial(func, (self.before - date(1970, 1, 1)).days), schema
        )


def _array_column(
    func: Callable[[pa.Array], pa.Array], packed: str, kind: str
) -> Column:
    return F.arrow_udf(lambda stores: func(stores), f"array<{kind}>")(packed)


def _pack(days: pa.Table) -> Batches:
    store_ids = days["store_id"].to_numpy()
    starts = find_run_starts(store_ids)
    columns = {"store_id": store_ids[starts]}
    for name, dtype in _ENTRY_DTYPES.items():
        entries, values = np.empty(len(days), dtype), days[name].cast(
            pa.from_numpy_dtype(dtype["value"])
        )
        entries["value"], entries["missing"] = (
            values.fill_null(0).to_numpy(),
            values.is_null().to_numpy(),
        )
        columns[name] = [
            store_entries.tobytes() for store_entries in np.split(entries, starts[1:])
        ]
    yield from pa.table(columns).to_batches(100)


def _unpack(name: str, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a packed column into a flat array of entries and the entry count per store."""
    packed = packed.cast(pa.large_binary())
    dtype = _ENTRY_DTYPES[name]
    _, offsets_buffer, data_buffer = packed.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, packed.offset + len(packed) + 1)[
        packed.offset :
    ]
    entries = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return entries, (np.diff(offsets) // dtype.itemsize).astype(np.int32)


def _to_doubles(entries: np.ndarray) -> np.ndarray:
    values = entries["value"].astype(float)
    values[entries["missing"].copy()] = np.nan
    return values


def _iter_chunks(amounts: pa.Array) -> Iterator[slice]:
    """Return slices covering about ``CHUNK_DAYS`` store-days each, without splitting a store."""
    _, starts = np.unique(
        _unpack("sales_amount", amounts)[1].cumsum() // CHUNK_DAYS, return_index=True
    )
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(amounts)])


def _to_list_array(name: str, packed: pa.Array) -> pa.Array:
    entries, lengths = _unpack(name, packed)
    values = pa.array(entries["value"].copy(), mask=entries["missing"].copy())
    return pa.ListArray.from_arrays(np.append(0, lengths.cumsum()), values)


def _derive_feature(feature: str, amounts: pa.Array) -> pa.Array:
    arrays = [pa.array([], pa.list_(pa.float64()))]
    for chunk in _iter_chunks(amounts):
        entries, lengths = _unpack("sales_amount", amounts[chunk])
        values = pa.array(
            HISTORY_FEATURE_FUNCTIONS[feature](
                *pad_store_series(_to_doubles(entries), lengths)
            ),
            from_pandas=True,
        )
        arrays.append(pa.ListArray.from_arrays(np.append(0, lengths.cumsum()), values))
    return pa.concat_arrays(arrays)


def _iter_train_columns(
    features: Sequence[str],
    before: int,
    batches: Batches,
    sample: tuple[int, int] | None = None,
) -> Iterator[dict[str, np.ndarray]]:
    """Yield training columns per chunk of stores: ``key``, ``sales_amount`` and at least the given features.

    If ``sample`` is given, rows are sampled before any feature is derived.
    """
    for stores in (
        batch[chunk]
        for batch in batches
        for chunk in _iter_chunks(batch["sales_amount"])
    ):
        dates, lengths = _unpack("sale_date", stores["sale_date"])
        amounts, is_open = (
            _to_doubles(_unpack(name, stores[name])[0])
            for name in ("sales_amount", "is_open")
        )
        padded_sales, positions = pad_store_series(amounts, lengths)
        is_eligible = (
            (is_open == 1)
            & (amounts > 0)
            & ~np.isnan(padded_sales[positions - HISTORY_ROWS])
        )
        row_idx = np.flatnonzero(is_eligible & (dates["value"] < before))
        store_idx = np.repeat(np.arange(len(stores)), lengths)[row_idx]
        key = np.array(
            [stores["store_id"].to_numpy()[store_idx], dates["value"][row_idx]]
        )
        if sample:
            sample_idx = np.flatnonzero(
                day_arrays.xxhash64(*key) % sample[1] < sample[0]
            )
            row_idx = row_idx[sample_idx]
            store_idx = store_idx[sample_idx]
            key = key[:, sample_idx]
        if not row_idx.size:
            continue
        epoch_days = key[1].astype(np.int32)
        positions = positions[row_idx]
        columns = {"key": key, "sales_amount": amounts[row_idx]}
        for name in {*features, "day_of_week"}:
            if name in HISTORY_FEATURE_FUNCTIONS:
                columns[name] = HISTORY_FEATURE_FUNCTIONS[name](padded_sales, positions)
            elif name in DAY_TYPES:
                columns[name] = _to_doubles(_unpack(name, stores[name])[0])[row_idx]
            elif name in stores.schema.names:
                columns[name] = to_float_array(stores[name])[store_idx]
        if set(features) - set(columns):
            columns |= day_arrays.weekday_fields(columns["day_of_week"])
        if set(features) - set(columns):
            columns |= day_arrays.date_fields(epoch_days, stores, store_idx)
        yield columns


def _count_train_days(before: int, batches: Batches) -> Batches:
    day_count = sum(
        len(columns["sales_amount"])
        for columns in _iter_train_columns((), before, batches)
    )
    yield pa.record_batch({"days": [day_count]})


def _compute_summaries(with_digest: bool, before: int, batches: Batches) -> Batches:
    records = []
    for columns in _iter_train_columns(
        FEATURES if with_digest else list(_NULL_SOURCE_COLUMNS.values()),
        before,
        batches,
    ):
        labels = np.log1p(columns["sales_amount"])
        stats = {
            "days": len(labels),
            "mean": labels.mean(),
            "variance": labels.var(),
            "last": columns["key"][1].max(),
            "digest": _compute_digest(columns) if with_digest else 0,
        }
        records.append(
            stats
            | {
                name: bool(np.isnan(columns[source]).any())
                for name, source in _NULL_SOURCE_COLUMNS.items()
            }
        )
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _compute_digest(columns: Mapping[str, np.ndarray]) -> int:
    row_hashes = np.ones(len(columns["sales_amount"]), np.uint64)
    for name in ("sales_amount", *FEATURES):
        row_hashes ^= columns[name].view(np.uint64)
        row_hashes ^= row_hashes >> 32
        row_hashes *= np.uint64(0x9E3779B185EBCA87)
    return int(np.bitwise_xor.reduce(row_hashes.view(np.int64)))


def _compute_profiles(before: int, batches: Batches) -> Batches:
    aggregates = {
        "low": np.min,
        "high": np.max,
        "own_mean": np.mean,
        "variance": np.var,
    }
    for columns in _iter_train_columns(FEATURES, before, batches):
        non_null = [columns[name][~np.isnan(columns[name])] for name in FEATURES]
        profile = {
            "place": range(len(FEATURES)),
            "days": [len(columns[name]) for name in FEATURES],
            "held": [len(values) for values in non_null],
        }
        for name, aggregate in aggregates.items():
            profile[name] = pa.array(
                [aggregate(values) if values.size else None for values in non_null],
                pa.float64(),
            )
        yield pa.record_batch(profile)


def _cells(
    spans: Sequence[tuple[str, float, float, int]], before: int, batches: Batches
) -> Batches:
    """Compute one task's partial histograms for ``medians_from_counts``."""
    histogram_sizes = [
        CELL_LIMIT if value_count else 2**_BUCKET_BITS for *_, value_count in spans
    ]
    histograms = [
        (np.full(size, np.inf), np.full(size, -np.inf), np.zeros(size, np.int64), [])
        for size in histogram_sizes
    ]
    for columns in _iter_train_columns([name for name, *_ in spans], before, batches):
        for (name, low, high, value_count), (mins, maxs, counts, raw_values) in zip(
            spans, histograms
        ):
            values = (
                columns[name][
                    (columns[name] >= low)
                    & (columns[name] <= high)
                    & np.isfinite(columns[name])
                ]
                + 0.0
            )
            if not value_count:
                bins = (values.view(np.uint64) >> 64 - _BUCKET_BITS).astype(np.intp)
            elif value_count > CELL_LIMIT:
                bins = ((values - low) / (high - low) * (CELL_LIMIT - 1)).astype(
                    np.intp
                )
            else:
                raw_values.extend(values)
                continue
            np.minimum.at(mins, bins, values)
            np.maximum.at(maxs, bins, values)
            np.add.at(counts, bins, 1)
    for range_idx, (mins, maxs, counts, raw_values) in enumerate(histograms):
        bins = np.flatnonzero(counts)
        arrays = (
            [raw_values, raw_values, raw_values, [1] * len(raw_values)]
            if raw_values
            else [1.0 * bins, mins[bins], maxs[bins], counts[bins]]
        )
        yield pa.record_batch(
            [np.full(len(arrays[0]), range_idx), *arrays],
            ["span", "cell", "low", "high", "held"],
        )


def _build_examples(
    fill: Mapping[str, float],
    center: Mapping[str, float],
    sample: tuple[int, int] | None,
    before: int,
    batches: Batches,
) -> Batches:
    for columns in _iter_train_columns(FEATURES, before, batches, sample):
        inputs = {name: columns[name] for name in FEATURES}
        inputs |= {
            name: np.where(np.isnan(inputs[name]), value, inputs[name])
            for name, value in fill.items()
        }
        inputs |= {name: inputs[name] - value for name, value in center.items()}
        inputs |= {
            "label": np.log1p(columns["sales_amount"]),
            "key_hash": day_arrays.murmur3(*columns["key"]),
        }
        yield pa.record_batch(inputs)
