"""Features of short signals that are held in array cells. Every row stands alone, so nothing is shuffled."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, sort_array, when

from foresift.functions.arrays import (
    array_sum,
    array_all_finite,
    sorted_mode,
    sorted_quantile,
)
from foresift.operators.batches import from_matrix, group_rows, to_matrix, to_numbers

Z_95 = 1.959964
MAX_FIELD_CELLS = 1_000_000
SPECTRAL_MEASURES = (
    "centroid",
    "bandwidth_2",
    "bandwidth_3",
    "bandwidth_4",
    "rolloff",
    "flatness",
)
FRAME_STATISTICS = ("mean", "std", "min_value", "median", "max_value")
ROLLOFF_SHARE = 0.85
MIN_POWER = 1e-10


def _select_finite_signals(
    signals: DataFrame, keep: Sequence[str], signal: str
) -> DataFrame:
    return signals.filter(array_all_finite(signal)).select(
        *keep, col(signal).cast("array<double>").alias("samples")
    )


def describe_signals(signals: DataFrame, keep: Sequence[str], signal: str) -> DataFrame:
    """Descriptive statistics of each signal that has at least two samples, all finite.

    ``mad`` is the mean absolute deviation, and ``kurtosis`` is 3 for a normal distribution.
    """
    ordered = (
        _select_finite_signals(signals, keep, signal)
        .filter("size(samples) >= 2")
        .select(
            *keep,
            sort_array("samples").alias("ordered"),
            array_sum("samples").alias("total"),
        )
        .selectExpr(
            "*",
            "size(ordered) AS n",
            "ordered[0] AS min_value",
            "element_at(ordered, -1) AS max_value",
        )
        .selectExpr("*", "if(min_value = max_value, min_value, total / n) AS mean")
    )

    def mean_of(term: str):
        return expr(f"aggregate(ordered, 0D, (sum, x) -> sum + {term}) / n")

    moments = ordered.withColumns(
        {
            **{f"m{power}": mean_of(f"pow(x - mean, {power})") for power in (2, 3, 4)},
            "mad": mean_of("abs(x - mean)"),
            "median": sorted_quantile("ordered", 0.5),
            "iqr": sorted_quantile("ordered", 0.75) - sorted_quantile("ordered", 0.25),
            "commonest": sorted_mode("ordered"),
        }
    )
    return moments.selectExpr(
        *keep,
        "n",
        "mean",
        "min_value",
        "max_value",
        "max_value - min_value AS value_range",
        "sqrt(m2 * n / (n - 1)) AS std",
        "std / sqrt(n) AS std_err",
        f"mean - {Z_95}D * std_err AS ci_lower",
        f"mean + {Z_95}D * std_err AS ci_upper",
        "median",
        "iqr",
        "mad",
        "try_divide(std, mean) AS coef_var",
        "try_divide(m3, pow(m2, 1.5)) AS skewness",
        "try_divide(m4, m2 * m2) AS kurtosis",
        "n / 6 * (pow(skewness, 2) + pow(kurtosis - 3, 2) / 4) AS jarque_bera",
        "commonest.value AS mode_value",
        "commonest.length / n AS mode_share",
    )


def _summation_fields(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for members in group_rows(to_numbers(batch["samples"].value_lengths())):
        length = len(batch["samples"][members[0]])
        for part in np.array_split(
            members, min(len(members), -(-len(members) * length**2 // MAX_FIELD_CELLS))
        ):
            samples = to_matrix(batch["samples"].take(part))
            cosines = (
                2
                * (
                    (samples - samples.min(axis=1, keepdims=True))
                    / np.ptp(samples, axis=1, keepdims=True)
                )
                - 1
            )
            sines = np.sqrt((1 - cosines) * (1 + cosines))
            fields = (
                cosines[:, :, None] * cosines[:, None]
                - sines[:, :, None] * sines[:, None]
            ).clip(-1, 1)
            rows = batch.drop_columns(["samples"]).take(np.repeat(part, length))
            rows = rows.append_column(
                "row_index",
                pa.array(np.tile(np.arange(length, dtype=np.int32), len(part))),
            )
            yield rows.append_column(
                "field_row", from_matrix(fields.reshape(-1, length))
            )


def gramian_fields(signals: DataFrame, keep: Sequence[str], signal: str) -> DataFrame:
    """The Gramian angular summation field of each finite, non-constant signal, as one ``field_row`` per ``row_index``.

    The field turns a signal into an image that vision models can read: samples are scaled to cosines, and each entry is
    the cosine of the sum of two angles. That is two outer products, which numpy does far faster than array functions.
    """
    varying = _select_finite_signals(signals, keep, signal).filter(
        "array_min(samples) < array_max(samples)"
    )
    schema = varying.selectExpr(
        *keep, "0 AS row_index", "samples AS field_row"
    ).schema.toNullable()
    return varying.mapInArrow(
        lambda batches: (
            rows for batch in batches for rows in _summation_fields(batch)
        ),
        schema,
    )


def _compute_spectral_measures(
    signals: np.ndarray, frame_length: int, sample_rate: float
) -> np.ndarray:
    """For equally long signals, each of the ``SPECTRAL_MEASURES`` in each frame: signals by measures by frames."""
    padded = np.pad(signals, ((0, 0), (frame_length // 2, frame_length // 2)))
    frames = np.lib.stride_tricks.sliding_window_view(padded, frame_length, axis=1)[
        :, :: frame_length // 4
    ]
    magnitudes = np.abs(np.fft.rfft(frames * np.hanning(frame_length + 1)[:-1]))
    frequencies = np.fft.rfftfreq(frame_length) * sample_rate
    cumulated = magnitudes.cumsum(axis=2)
    shares = magnitudes / np.where(cumulated[..., -1:] > 0, cumulated[..., -1:], 1)
    centroid = shares @ frequencies
    widths = [
        (shares * np.abs(frequencies - centroid[..., None]) ** p).sum(axis=2) ** (1 / p)
        for p in (2, 3, 4)
    ]
    rolloff = frequencies[
        (cumulated >= ROLLOFF_SHARE * cumulated[..., -1:]).argmax(axis=2)
    ]
    power = np.maximum(magnitudes**2, MIN_POWER)
    return np.stack(
        [
            centroid,
            *widths,
            rolloff,
            np.exp(np.log(power).mean(axis=2)) / power.mean(axis=2),
        ],
        axis=1,
    )


def spectral_summaries(
    signals: DataFrame,
    keep: Sequence[str],
    signal: str,
    frame_length: int = 2048,
    sample_rate: float = 44_100,
) -> DataFrame:
    """Per non-empty finite signal, ``n_frames`` and each ``<measure>_<statistic>`` over the frames of its spectrogram.

    Frames are centred on every quarter of their length, with zeros beyond the ends, under a periodic Hann window.
    """
    if frame_length < 4 or frame_length % 4:
        raise ValueError(
            f"The frame length must be a positive multiple of 4, not {frame_length}."
        )
    names = [
        f"{measure}_{statistic}"
        for measure in SPECTRAL_MEASURES
        for statistic in FRAME_STATISTICS
    ]

    @arrow_udf("array<double>")
    def summarise(samples: pa.Array) -> pa.Array:
        lengths = to_numbers(samples.value_lengths())
        summaries = np.zeros((len(samples), len(names)))
        for alike in group_rows(lengths):
            cells = 16 * (int(lengths[alike[0]]) + frame_length)
            for rows in np.array_split(
                alike, min(len(alike), len(alike) * cells // MAX_FIELD_CELLS + 1)
            ):
                frames = _compute_spectral_measures(
                    to_matrix(samples.take(rows)), frame_length, sample_rate
                )
                spread = frames.std(axis=2, ddof=min(frames.shape[2] - 1, 1))
                statistics = [
                    frames.mean(axis=2),
                    spread,
                    *np.quantile(frames, [0, 0.5, 1], axis=2),
                ]
                summaries[rows] = np.stack(statistics, axis=2).reshape(len(rows), -1)
        return from_matrix(summaries)

    usable = (
        _select_finite_signals(signals, keep, signal)
        .filter("size(samples) > 0")
        .withColumn("summary", summarise("samples"))
    )
    described = usable.selectExpr(
        *keep,
        f"int(1 + size(samples) DIV {frame_length // 4}) AS n_frames",
        *(f"summary[{at}] AS {name}" for at, name in enumerate(names)),
    )
    deviations = (f"{measure}_std" for measure in SPECTRAL_MEASURES)
    return described.withColumns(
        {name: when(col("n_frames") > 1, col(name)) for name in deviations}
    )
