"""Column expressions for arrays of spans: zero-based, half-open ``[start, stop)`` byte ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    zip_with,
)

from searchtide.llm.frames import let


def merge_spans(spans: Column) -> Column:
    """Merge overlapping, nested or adjacent ``spans`` into sorted, disjoint spans."""

    def merge_sorted(endpoints: Column) -> Column:
        # With starts and stops sorted separately, a gap is where a start exceeds the previous stop.
        starts = endpoints["starts"]
        stops = endpoints["stops"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(stops, i - 1))
        )
        merged_stops = F.filter(
            stops, lambda stop, i: (i == size(stops) - 1) | (stop < get(starts, i + 1))
        )
        return zip_with(
            merged_starts,
            merged_stops,
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    starts = sort_array(spans["start"])
    stops = sort_array(spans["stop"])
    return let(struct(starts.alias("starts"), stops.alias("stops")), merge_sorted)


def extract_outside_spans(text: Column, spans: Column) -> Column:
    """Return the binary segments of ``text`` before, between and after already merged ``spans``."""
    segment_starts = concat(array(lit(0)), spans["stop"])
    segment_stops = concat(spans["start"], array(octet_length(text)))
    return let(
        text.cast("binary"),
        lambda data: zip_with(
            segment_starts,
            segment_stops,
            lambda start, stop: substring(data, start + 1, stop - start),
        ),
    )
