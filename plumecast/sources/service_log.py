"""Parser for the forecast service's text log."""

from pyspark.sql import DataFrame

from plumecast.functions.clock import parse_time
from plumecast.functions.sql import with_columns, aliased_columns, string

# A call is logged as: 2005-03-13 00:18:34 | INFO     | service.http | POST /predict -> 200 en 23.1 ms
CALL_RECORD_PATTERN = r"\A[\d-]{10} [\d:]{8} \| [A-Z]+ +\| [^ ]+ \| [A-Z]+ /[^ ]* -> \d{3} en \d+\.\d+ ms\z"


def split_calls(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse lines that fully match the call format, returning the typed calls and the unmatched lines unchanged."""
    timestamped_df = with_columns(lines, ts=parse_time("left(line_text, 19)"))
    is_call = f"ts IS NOT NULL AND line_text RLIKE {string(CALL_RECORD_PATTERN)}"
    calls = with_columns(
        timestamped_df.filter(is_call), words="split(line_text, ' +')"
    ).select(
        "line_id",
        "instance_id",
        "ts",
        *aliased_columns(
            log_level="words[3]",
            http_method="words[7]",
            endpoint="words[8]",
            status_code="int(words[10])",
            latency_ms="double(words[12])",
        ),
    )
    return calls, timestamped_df.filter(f"NOT ({is_call})").drop("ts")
