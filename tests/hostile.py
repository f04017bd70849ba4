"""Generate a small random loan book covering every edge case that the source schema allows.

All data is synthetic, including the deliberately corrupted dump text. Keys are skewed: one application,
one borrower and one loan in the update feed each account for a third of their table's rows.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import (
    ByteType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from creditloom.sources.schema import (
    LOOKUPS,
    SOURCE_TABLES,
    UPDATE_PAYLOAD,
    Field,
    Table,
)
from tests.sources import STATUSES

BAD_DATES = [
    *(
        "0000-00-00",
        "0001-01-01",
        "0000-05-05",
        "2018-07-00",
        "2019-02-30",
        "1900-02-29",
        "2019-13-01",
    ),
    *(
        "",
        "2019",
        "2019-1-1",
        " 2019-1-01",
        "2019-01-1 ",
        "2019-01-01\n",
        "+2019-1-01",
        "٢٠١٩-01-01",
        "20190101",
    ),
]
EDGE_CASE_TEXTS = [
    *(
        "Café",
        "CAFE",
        "café",
        "cafe ",
        " café",
        "İş",
        "iş",
        "Straße",
        "STRASSE",
        "Łódź",
        "lodz",
        "倉庫係",
        "🥖",
    ),
    *("", " ", "NULL", "\\N", "it's", "''", 'say "hi"', "a,b", "),(", ";"),
    *("back\\slash\\", "\\n", "two\nlines", "cr\r\nlf", "\t#"),
]
_CODES = {
    "loan_status": [
        *STATUSES,
        "CURRENT",
        "chargéd off",
        "late (over 120 days)",
        "Current ",
    ],
    "grade": ["A", "B", "D", "G", "d", "NA"],
    "term": ["36", "60", "1", "012", "0", "999", "1000", "３６", "36 ", "long"],
    "purpose": ["other", "Other", "vehicle", "VÉHICLE", "vehicle "],
    "zip3": ["001", "010", "1"],
}
_INTEGER_LIMITS = {
    ByteType(): 2**7,
    ShortType(): 2**15,
    IntegerType(): 2**31,
    LongType(): 2**63,
}
_TYPICAL_MAGNITUDES = {
    "annual_inc": 200_000,
    "dti": 110,
    "int_rate": 30,
    "installment": 900,
    "revol_util": 100,
}
_MALFORMED_LITERALS = [
    *("'many'", "''", "1e3", "+5", "5.", ".5", "1.234", "' 7'", "'7 '", "'٧'"),
    *("9" * 45, "-129", "32768", "2147483648"),
]
_BOUNDARY_LITERALS = [
    "-128",
    "127",
    str(2**63 - 1),
    str(2**63),
    "'-0'",
    "0" * 45 + "7",
    "9999.99",
    "10000",
    "NULL",
]


def generate_adversarial_tables(seed: int, size: int = 240) -> dict[str, list[dict]]:
    return _AdversarialDataGenerator(random.Random(seed), size).tables()


class _AdversarialDataGenerator:
    def __init__(self, rng: random.Random, size: int) -> None:
        self.chance = rng
        self.size = size
        self.code_ids: dict[str, list[int]] = {}

    def tables(self) -> dict[str, list[dict]]:
        tables = {"lookup_code": self.catalog()}
        for name, table in SOURCE_TABLES.items():
            fraction = 0.5 if name.endswith("_case") else 0.93
            tables[name] = [
                self.row(table, key)
                for key in range(-3, self.size)
                if key == 7 or self.happens(fraction)
            ]
        return {**tables, "loan_update": self.feed(tables), "dump_file": self.dumps()}

    def happens(self, probability: float) -> bool:
        return self.chance.random() < probability

    def microseconds(self, *choices: int) -> timedelta:
        return timedelta(microseconds=self.chance.choice(choices))

    def catalog(self) -> list[dict]:
        rows = []
        for lookup in (*LOOKUPS, "unknown_lookup"):
            codes = _CODES.get(lookup) or [
                *EDGE_CASE_TEXTS[:3],
                *self.chance.sample(EDGE_CASE_TEXTS, 5),
            ]
            self.code_ids[lookup] = self.chance.sample(range(-2, 14), len(codes))
            for code_id, code in zip(self.code_ids[lookup], codes, strict=True):
                attributes = {
                    "display_name": self.chance.choice(
                        [None, "Norte", "Ñandú", "sur", "Sin dato"]
                    ),
                    "grade_id": self.chance.choice(
                        [None, 99, *self.code_ids.get("grade", [1])]
                    ),
                    "emp_years": self.chance.choice([None, 0, 5]),
                    "added_in": self.chance.choice([-1, 1, 5]),
                }
                rows.append(
                    {
                        "lookup_name": lookup,
                        "code_id": code_id,
                        "code": code,
                        **attributes,
                    }
                )
        return rows

    def row(self, table: Table, key: int) -> dict:
        return {
            table.key: key,
            **{field.name: self.value(field) for field in table.fields[1:]},
        }

    def value(self, field: Field):
        choice, name = self.chance.choice, field.name
        if not field.required and self.happens(0.08):
            return None
        if name in ("application_id", "borrower_id"):
            return (
                7 if self.happens(1 / 3) else self.chance.randrange(-3, self.size + 5)
            )
        if name.removesuffix("_id") in LOOKUPS:
            valid_ids = self.code_ids[name.removesuffix("_id")]
            return valid_ids[0] if self.happens(0.45) else choice([*valid_ids, 99])
        if name in ("listing_id", "decision_id"):
            return self.chance.randrange(self.size * 4)
        if field.is_date:
            year = choice([2009, 2010, 2016, 2016, 2016, 2017, 2020])
            day = date(year, 12, 15) + timedelta(self.chance.randrange(45))
            return choice(BAD_DATES) if self.happens(0.08) else day.isoformat()
        if isinstance(field.type, StringType):
            is_edge_case = self.happens(
                0.1 if name == "external_application_key" else 0.7
            )
            return (
                choice(EDGE_CASE_TEXTS)
                if is_edge_case
                else f"t{self.chance.randrange(self.size * 9)}"
            )[: field.max_length]
        return self.number(field)

    def number(self, field: Field):
        if isinstance(field.type, DecimalType):
            unit = Decimal(1).scaleb(-field.type.scale)
            limit = 10**field.type.precision
        else:
            unit, limit = 1, _INTEGER_LIMITS[field.type]
        if self.happens(0.08):
            return unit * self.chance.choice([0, 0, 1, -1, limit - 1, 1 - limit])
        typical_max = min(int(_TYPICAL_MAGNITUDES.get(field.name, 9_000) / unit), limit)
        return unit * self.chance.randrange(
            0, typical_max, typical_max // 10 if self.happens(0.3) else 1
        )

    def feed(self, tables: dict[str, list[dict]]) -> list[dict]:
        loans_by_id = {}
        for name in ("loan", "loan_terms", "payment_status_snapshot"):
            for row in tables[name]:
                loans_by_id.setdefault(row["loan_id"], {"application_id": 0}).update(
                    row
                )
        rows = []
        for update_id in self.chance.sample(range(-5, 5_000), self.size * 3):
            loan_id = (
                7
                if self.happens(1 / 3)
                else self.chance.randrange(self.size - 70, self.size + 10)
            )
            year_month = self.chance.choice(
                [(1969, 12), (2021, 11), (2021, 12), (2022, 1), (2022, 2), (2022, 6)]
            )
            exported_at = datetime(*year_month, 1, tzinfo=UTC) + self.microseconds(
                -1, 0, 0, 1, 10**12
            )
            delay = self.microseconds(
                -1_500_000, 0, 86_400 * 10**6, 86_400 * 10**6 + 1, 10**13
            )
            payload = {field.name: self.value(field) for field in UPDATE_PAYLOAD}
            if self.happens(0.15):
                payload = loans_by_id.get(loan_id, payload)
            header = {
                "update_id": update_id,
                "exported_at": exported_at,
                "received_at": exported_at + delay,
            }
            update = {
                **payload,
                **header,
                "loan_id": loan_id,
                "is_deleted": self.happens(0.12),
            }
            rows += [update] * self.chance.choice([1, 1, 1, 1, 1, 2, 4])
        self.chance.shuffle(rows)
        return rows

    def dumps(self) -> list[dict]:
        files = [("notes.sql", 99, "borrower", "INSERT INTO `borrower` VALUES (1);")]
        for batch_id in range(12):
            fault_rate = self.chance.choice([0, 0.01, 0.15])
            for name, table in SOURCE_TABLES.items():
                for copy_index in range(
                    self.chance.choice([0, 2]) if self.happens(fault_rate) else 1
                ):
                    files.append(
                        (
                            f"{batch_id}/{'é' * copy_index}{name}.sql",
                            batch_id,
                            name,
                            self.dump_text(table, fault_rate),
                        )
                    )
        return [
            dict(
                zip(
                    ("file_name", "batch_id", "source_table", "sql_text"),
                    file,
                    strict=True,
                )
            )
            for file in files
        ]

    def dump_text(self, table: Table, fault_rate: float) -> str:
        choice = self.chance.choice
        keys = self.chance.sample(range(-3, self.size // 2), 30)
        lines = [
            "-- INSERT INTO `x` VALUES (0);",
            f"CREATE TABLE `{table.name}` (",
            "  `id` bigint",
            ");",
            "",
        ]
        for _ in range(choice([0, 1, 2, 3, 3])):
            tuples = [
                self.tuple_text(table, keys.pop(), fault_rate)
                for _ in range(choice([0, 1, 10, 10]))
            ]
            keyword = choice(["INSERT INTO", "insert into", "\t Insert Into"])
            prefix = f"{keyword} `{table.name}`" + choice([" VALUES ", "\nVALUES\n"])
            statement = (
                prefix
                + choice([",", " ,\n  ", ",\n\n"]).join(tuples)
                + choice([";", "\n;  "])
            )
            if self.happens(fault_rate):
                truncated = statement[: self.chance.randrange(13, len(statement))]
                statement = choice([truncated, statement + " -- done", prefix + "(x);"])
            lines += [statement, *choice([[], ["UNLOCK TABLES;"]])]
        return "\n".join(lines).replace("\n", choice(["\n", "\r\n"]))

    def tuple_text(self, table: Table, key: int, fault_rate: float) -> str:
        row = self.row(table, key)
        values = [
            self.literal(
                row[f.name][: f.max_length]
                if isinstance(row[f.name], str)
                else row[f.name]
            )
            for f in table.fields
        ]
        if self.happens(3 * fault_rate):
            values[self.chance.randrange(len(values))] = self.chance.choice(
                [*_MALFORMED_LITERALS, *_BOUNDARY_LITERALS, f"'{'é' * 513}'"]
            )
        if self.happens(fault_rate / 2):
            values = self.chance.choice([values[:-1], [*values, "NULL"]])
        return f"({','.join(values)})"

    def literal(self, value) -> str:
        if value is None:
            return "NULL"
        if not isinstance(value, str):
            return f"'{value}'" if self.happens(0.1) else str(value)
        escapes = {
            "\\": "\\\\",
            "'": self.chance.choice(["''", "\\'"]),
            "\n": "\\n",
            "\r": "\\r",
            "\t": "\\t",
            '"': '\\"',
        }
        return (
            "'"
            + "".join(escapes.get(character, character) for character in value)
            + "'"
        )
