"""Record fingerprints: SHA-256 of a record's canonical JSON.

Canonical JSON has keys sorted at every level, one space after each comma and colon, and non-ASCII characters
as lower-case escapes. Integers stay integers, and other numbers use their shortest double representation.
Fingerprints are therefore independent of the service's key order, whitespace and escaping. Spark's JSON writer
has no such mode, which makes this the only ingestion step that runs in Python, one page at a time.
"""

import json

from pyspark.sql import Column
from pyspark.sql.functions import sha2

from almanark.session import register_module_by_value

register_module_by_value(__name__)


def fingerprint(payload: Column) -> Column:
    """Return the lower-case hex SHA-256 of a record's canonical JSON."""
    return sha2(payload, 256)


def canonical_texts(body: str) -> list[str]:
    """Serialize each record in a ``[metadata, records]`` response body as canonical JSON."""
    return list(
        map(
            json.JSONEncoder(sort_keys=True, check_circular=False).encode,
            json.loads(body)[1],
        )
    )


def record_spellings(record: dict) -> list[str]:
    """Return a typed record's candidate canonical JSON strings: a whole ``value`` may have been a float or an int."""
    value = record["value"]
    candidates = (
        [value, int(value)] if value is not None and value.is_integer() else [value]
    )
    return [
        json.dumps({**record, "value": candidate}, sort_keys=True)
        for candidate in candidates
    ]
