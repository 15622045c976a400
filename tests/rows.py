"""Build small nested rows for a declared schema from dicts; fields left
out are NULL."""

from pyspark.sql import types as T


def _convert(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.StructType):
        return tuple(_convert(value.get(f.name), f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return [_convert(v, dtype.elementType) for v in value]
    return value


def frame(spark, ddl, rows):
    schema = T._parse_datatype_string(ddl)
    return spark.createDataFrame([_convert(r, schema) for r in rows], schema)
