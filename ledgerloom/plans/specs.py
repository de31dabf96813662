"""Declarative table specs: columns, key, foreign keys, unique values and length limits.

Operators never know table names; a plan passes them the spec of the table it
is working on.  The five banking tables below are just five specs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from types import MappingProxyType

from pyspark.sql import types as T


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,2)": T.DecimalType(18, 2),
}


def data_type(name: str) -> T.DataType:
    return _TYPES[name]


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    unique: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=lambda: MappingProxyType({}))
    audit: bool = True

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def data_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, data_type(t), True) for c, t in self.columns]
        )

    @property
    def schema(self) -> T.StructType:
        """Stored schema: the data columns, then the two audit timestamps."""
        fields = list(self.data_schema.fields)
        if self.audit:
            fields += [
                T.StructField("created_at", T.TimestampNTZType(), True),
                T.StructField("updated_at", T.TimestampNTZType(), True),
            ]
        return T.StructType(fields)

    @property
    def parents(self) -> list[str]:
        return sorted({fk.parent for fk in self.foreign_keys})


def load_order(specs: Mapping[str, TableSpec], tables: list[str] | None = None) -> list[str]:
    """Tables ordered parents first (a topological sort along the foreign keys).

    With ``tables`` the result also contains every ancestor they need.
    """
    wanted = list(tables or specs)
    order: list[str] = []
    visiting: set[str] = set()

    def visit(name: str) -> None:
        if name in order:
            return
        if name in visiting:
            raise ValueError(f"foreign keys form a cycle through {name}")
        visiting.add(name)
        for parent in specs[name].parents:
            visit(parent)
        visiting.discard(name)
        order.append(name)

    for name in sorted(wanted, key=lambda n: list(specs).index(n)):
        if name not in specs:
            raise ValueError(f"unknown table {name!r}")
        visit(name)
    return order


def children_of(specs: Mapping[str, TableSpec], parent: str) -> list[str]:
    """Tables whose foreign keys point at ``parent``, directly or through others."""
    out: list[str] = []
    frontier = [parent]
    while frontier:
        current = frontier.pop()
        for name, spec in specs.items():
            if name not in out and any(fk.parent == current for fk in spec.foreign_keys):
                out.append(name)
                frontier.append(name)
    return out


# The five warehouse tables.  Lengths are the VARCHAR limits of the warehouse
# definition; FLOAT is eight bytes there, hence double.
MARITAL_STATUS = TableSpec(
    name="marital_status",
    columns=(("marital_id", "int"), ("value", "string")),
    key=("marital_id",),
    unique=("value",),
    max_lengths=MappingProxyType({"value": 50}),
)

EDUCATION_STATUS = TableSpec(
    name="education_status",
    columns=(("education_id", "int"), ("value", "string")),
    key=("education_id",),
    unique=("value",),
    max_lengths=MappingProxyType({"value": 50}),
)

MARKETING_CAMPAIGN_DEPOSIT = TableSpec(
    name="marketing_campaign_deposit",
    columns=(
        ("loan_data_id", "bigint"),
        ("age", "int"),
        ("job", "string"),
        ("marital_id", "int"),
        ("education_id", "int"),
        ("default", "boolean"),
        ("balance", "int"),
        ("housing", "boolean"),
        ("loan", "boolean"),
        ("contact", "string"),
        ("day", "int"),
        ("month", "string"),
        ("duration", "int"),
        ("duration_in_year", "int"),
        ("campaign", "int"),
        ("days_since_last_campaign", "int"),
        ("previous_campaign_contacts", "int"),
        ("previous_campaign_outcome", "string"),
        ("subscribed_deposit", "boolean"),
    ),
    key=("loan_data_id",),
    foreign_keys=(
        ForeignKey("marital_id", "marital_status", "marital_id"),
        ForeignKey("education_id", "education_status", "education_id"),
    ),
    max_lengths=MappingProxyType(
        {"job": 100, "contact": 50, "month": 10, "previous_campaign_outcome": 50}
    ),
)

CUSTOMERS = TableSpec(
    name="customers",
    columns=(
        ("customer_id", "string"),
        ("birth_date", "date"),
        ("gender", "string"),
        ("location", "string"),
        ("account_balance", "double"),
    ),
    key=("customer_id",),
    max_lengths=MappingProxyType({"customer_id": 50, "gender": 10, "location": 255}),
)

TRANSACTIONS = TableSpec(
    name="transactions",
    columns=(
        ("transaction_id", "string"),
        ("customer_id", "string"),
        ("transaction_date", "date"),
        ("transaction_time", "string"),
        ("transaction_amount", "double"),
    ),
    key=("transaction_id",),
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
)

BANKING_SPECS: Mapping[str, TableSpec] = MappingProxyType(
    {
        s.name: s
        for s in (
            EDUCATION_STATUS,
            MARITAL_STATUS,
            CUSTOMERS,
            TRANSACTIONS,
            MARKETING_CAMPAIGN_DEPOSIT,
        )
    }
)
