"""Two synthetic monthly CSV exports, small enough to compute expected results by hand."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.cleaning import clean_events
from shoptrail.schemas import CSV_COLUMNS
from tests.support import HEADER, make_raw_events, write_lines

EXPORTS = {
    "2019-Dec.csv": [
        "2019-12-06 10:00:00 UTC,view,101,1,electronics.phone,zeta,50.00,1,s1",
        "2019-12-07 09:00:00 UTC,purchase,102,2,appliances.kitchen.oven,acme,300.00,1,s2",
        "2019-12-08 23:59:59 UTC,cart,103,3,,,300.50,2,s3",
        "2019-12-09 08:00:00 UTC,view,104,4,kids.toys,acme,0.00,3,s4",
        "2019-12-09 08:01:00 UTC,view,104,4,kids.toys,acme,-5.00,3,s4",
        "2019-12-09 08:02:00 UTC,view,104,4,kids.toys,acme,,3,s4",
        "2019-12-09 15:00:00 UTC,view,105,5,apparel,zeta,50.50,4,s5",
        "2019-12-10 07:00:00 UTC,view,106,6,electronics.audio,acme,10.00,4,s6",
    ],
    "2020-Jan.csv": [
        "2020-01-06 09:30:00 UTC,view,102,2,appliances.kitchen.oven,acme,100.00,1,s7"
    ],
}


def write(output_dir: Path) -> str:
    """Write the CSV exports to a directory and return its path."""
    for filename, lines in EXPORTS.items():
        write_lines(output_dir / filename, HEADER, *lines)
    return str(output_dir)


def _parse_record(line: str) -> dict:
    parsers = {"string": str, "bigint": int, "double": float}
    fields = zip(CSV_COLUMNS.items(), line.split(","))
    return {
        name: parsers[data_type](value) if value else None
        for (name, data_type), value in fields
    }


def events(spark: SparkSession) -> DataFrame:
    """Return the cleaned events from both exports."""
    records = [
        {"file_idx": file_idx, **_parse_record(line)}
        for file_idx, lines in enumerate(EXPORTS.values())
        for line in lines
    ]
    return clean_events(make_raw_events(spark, records))
