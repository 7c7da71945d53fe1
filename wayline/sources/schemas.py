"""Input schemas and schema validation helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FLIGHT = _build_schema(
    _id=_TEXT,
    dofw=_INT,
    carrier=_TEXT,
    origin=_TEXT,
    dest=_TEXT,
    crsdephour=_INT,
    crsdeptime=_DOUBLE,
    depdelay=_DOUBLE,
    crsarrtime=_DOUBLE,
    arrdelay=_DOUBLE,
    crselapsedtime=_DOUBLE,
    dist=_DOUBLE,
)
FIRE_DETECTION = _build_schema(
    area=_DOUBLE,
    perimeter=_DOUBLE,
    firenum=_DOUBLE,
    fire_id=_DOUBLE,
    lat=_DOUBLE,
    lon=_DOUBLE,
    fire_date=_TIME,
    julian=_INT,
    gmt=_INT,
    temp_k=_DOUBLE,
    spix=_DOUBLE,
    tpix=_DOUBLE,
    src=_TEXT,
    sat_src=_TEXT,
    conf=_INT,
    frp=_DOUBLE,
)
AIRPORT = _build_schema(id=_TEXT, city=_TEXT, state=_TEXT, country=_TEXT)
DELAY_SCORE = _build_schema(_id=_TEXT, model=_TEXT, depdelay=_DOUBLE, score=_DOUBLE)
PICKUP = _build_schema(dt=_TIME, lat=_DOUBLE, lon=_DOUBLE, base=_TEXT)
CENTER = _build_schema(cid=_LONG, clat=_DOUBLE, clon=_DOUBLE)
LINE = _build_schema(file_name=_TEXT, line_no=_LONG, line=_TEXT)
MESSAGE = _build_schema(
    shard=_LONG, msg_offset=_LONG, msg_ts=_TIME, payload=BinaryType()
)


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(df: DataFrame, *columns: str, table: str) -> None:
    """Raise ``SchemaMismatch`` if ``df`` is missing any of ``columns``. Types are not checked."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaMismatch(
            f"{table}: " + "; ".join(f"{name} is missing" for name in missing)
        )


def conform(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select the schema's columns from ``df``, or raise ``SchemaMismatch`` listing every missing or mistyped one."""
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        (
            f"{name} is {actual_types[name]}, not {type_name}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, type_name in expected_types.items()
        if actual_types.get(name) != type_name
    ]
    if errors:
        raise SchemaMismatch(f"{table}: " + "; ".join(errors))
    return df.select(*expected_types)
