"""CSV format options for lossless write/read round trips."""

import uuid

from creditloom.sources.store import FileFormat

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Files follow RFC 4180: null is an empty field and an empty string is "". Spark's reader only distinguishes
# the two when nullValue is a sentinel that never occurs in the data.
CSV = FileFormat(
    "csv",
    write_options={**_DIALECT, "nullValue": "", "emptyValue": '""'},
    read_options={
        **_DIALECT,
        "nullValue": uuid.uuid4().hex,
        "multiLine": "true",
        "mode": "FAILFAST",
    },
)
