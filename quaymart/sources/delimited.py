"""Parse and validate pipe-delimited records: unquoted fields, each terminated by `|`."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, octet_length, replace, split, when

from quaymart.functions.text import tidy
from quaymart.sources.tables import LINEITEM, ORDERS

_MONTH_DAY_PATTERN = (
    r"(?:0[13578]|1[02])-(?:0[1-9]|[12]\d|3[01])"
    r"|(?:0[469]|11)-(?:0[1-9]|[12]\d|30)"
    r"|02-(?:0[1-9]|1\d|2[0-8])"
)
_MULTIPLE_OF_FOUR_PATTERN = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR_PATTERN = rf"\d\d{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00"

# Regex for a non-empty value of each data type, excluding leading and trailing spaces.
_FIELD_PATTERNS = {
    "bigint": r"-?\d{1,18}",
    "double": r"-?\d{1,18}(?:\.\d++)?",
    "date": rf"(?!0000)\d{{4}}-(?:{_MONTH_DAY_PATTERN})|(?:{_LEAP_YEAR_PATTERN})-02-29",
    "string": r"[^|]++",
}


@dataclass(frozen=True)
class RecordFormat:
    """Schema of an entity's records: field names and types, and the key fields that must not be empty."""

    entity: str
    fields: dict[str, str]
    key: tuple[str, ...]

    def is_well_formed(self, record: Column) -> Column:
        """Check that a record has the expected field count and a trailing delimiter."""
        return record.endswith("|") & (_count_delimiters(record) == len(self.fields))

    def accepts(self, record: Column) -> Column:
        """Check that a record is well formed, every field matches its type and no key field is empty."""
        return record.rlike(self._pattern(required=self.key))

    def verdict(self, record: Column) -> Column:
        """Return 'ok' or the record's most severe validation error: 'bad_shape', then 'bad_value', then 'no_key'."""
        return (
            when(self.accepts(record), "ok")
            .when(~self.is_well_formed(record), "bad_shape")
            .when(record.rlike(self._pattern(required=())), "no_key")
            .otherwise("bad_value")
        )

    def typed_fields(self, raw_fields: Column) -> list[Column]:
        """Cast the `split_fields` output of a valid record to typed columns."""
        return [
            tidy(get(raw_fields, index)).try_cast(data_type).alias(name)
            for index, (name, data_type) in enumerate(self.fields.items())
        ]

    def _pattern(self, required: tuple[str, ...]) -> str:
        """Build a regex for the whole record. Backtracking is bounded, so matching is linear in record length."""
        field_patterns = (
            rf" *+(?:{_FIELD_PATTERNS[data_type]}){'' if name in required else '?'} *+\|"
            for name, data_type in self.fields.items()
        )
        return r"\A" + "".join(field_patterns) + r"\z"


def split_fields(record: Column) -> Column:
    """Split a record into an array of raw field strings."""
    return split(record, r"\|")


def _count_delimiters(record: Column) -> Column:
    return octet_length(record) - octet_length(replace(record, lit("|")))


ORDER_RECORDS = RecordFormat(
    "orders", ORDERS.business_columns | {"o_shippriority": "bigint"}, ORDERS.key
)
LINEITEM_RECORDS = RecordFormat("lineitem", LINEITEM.business_columns, LINEITEM.key)
RECORD_FORMATS = (ORDER_RECORDS, LINEITEM_RECORDS)


def is_well_formed(entity: Column, record: Column) -> Column:
    """Check that a record is well formed for its entity. Evaluates to false for unknown entities."""
    format_checks = (
        when(entity == fmt.entity, fmt.is_well_formed(record)) for fmt in RECORD_FORMATS
    )
    return coalesce(*format_checks, lit(False))
