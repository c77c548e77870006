"""Fixed schemas of the stored tables. They are declared, never inferred."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

LETTERS = StructType([
    StructField("letter", StringType()),
    StructField("glyph", StringType()),
    StructField("name", StringType()),
    StructField("meaning", StringType()),
    StructField("rationale", StringType()),
])

ROOTS = StructType([
    StructField("root", StringType()),
    StructField("parent", StringType()),
    StructField("action", StringType()),
    StructField("object", StringType()),
    StructField("abstract", StringType()),
    StructField("definition", StringType()),
])

USERS = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("password", StringType()),
    StructField("role", StringType()),
])

LETTER_COLUMNS = LETTERS.fieldNames()
ROOT_COLUMNS = ROOTS.fieldNames()
USER_COLUMNS = USERS.fieldNames()

#: Name of the derived direct-child count; it is computed, never stored.
COUNT = "root_count"
