"""Table schema specification shared by parsing, encoding and training."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from enum import StrEnum

# Names reserved for the columns that the library adds to a table.
RESERVED_NAMES = frozenset(
    {"line_id", "source", "value", "reason", "field"}
    | {"feature", "features", "fold", "label", "probability", "score", "prediction"}
)


class Role(StrEnum):
    """The role of a field in the ML pipeline."""

    NUMERIC = "numeric"
    CATEGORICAL = "categorical"
    LABEL = "label"
    PASS_THROUGH = "pass_through"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Field names, roles and parsing options for a table.

    Attributes:
        fields: mapping of field name to role, in file order.
        delimiter: the literal field separator. Quoting is not supported.
        missing_markers: strings that represent a missing value.
        classes: the allowed labels in index order, with the positive class last for binary labels.
            If empty, any label is allowed and classes are indexed by descending training frequency.
        label_suffix: suffix to strip once from the end of a label, if present.
    """

    fields: Mapping[str, Role]
    delimiter: str = ", "
    missing_markers: Sequence[str] = ()
    classes: Sequence[str] = ()
    label_suffix: str = ""

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "fields", {name: Role(r) for name, r in self.fields.items()}
        )
        object.__setattr__(self, "missing_markers", tuple(self.missing_markers))
        object.__setattr__(self, "classes", tuple(self.classes))
        if not self.delimiter:
            raise ValueError("the delimiter must not be empty")
        if len(self.named(Role.LABEL)) > 1:
            raise ValueError(f"more than one label field: {self.named(Role.LABEL)}")
        if len(set(self.classes)) < len(self.classes):
            raise ValueError(f"a class is listed twice: {self.classes}")
        for name, role in self.fields.items():
            is_reserved = name.lower() in RESERVED_NAMES and (name, role) != (
                "label",
                Role.LABEL,
            )
            if is_reserved or not name or name.startswith("_") or set(name) & set(".`"):
                raise ValueError(f"{name!r} cannot be the name of a field")

    def __eq__(self, other: object) -> bool:
        """Compare specs including field order, which mapping equality would ignore."""
        return isinstance(other, TableSpec) and self.to_json() == other.to_json()

    def __hash__(self) -> int:
        return hash(self.to_json())

    def named(self, role: Role) -> list[str]:
        """Return the names of the fields with the given `role`, in file order."""
        return [name for name, field_role in self.fields.items() if field_role == role]

    @property
    def names(self) -> list[str]:
        return list(self.fields)

    @property
    def numeric(self) -> list[str]:
        return self.named(Role.NUMERIC)

    @property
    def categorical(self) -> list[str]:
        return self.named(Role.CATEGORICAL)

    @property
    def features(self) -> list[str]:
        """Feature names in vector order: numeric fields, then categorical fields."""
        return self.numeric + self.categorical

    @property
    def label(self) -> str | None:
        return next(iter(self.named(Role.LABEL)), None)

    def unlabelled(self) -> "TableSpec":
        """Return a copy without the label field, for unlabelled records."""
        return replace(
            self, fields={n: r for n, r in self.fields.items() if r != Role.LABEL}
        )

    def ignoring(self, features: Iterable[str]) -> "TableSpec":
        """Return a copy with `features` marked as pass-through fields."""
        return replace(
            self, fields={**self.fields, **dict.fromkeys(features, Role.PASS_THROUGH)}
        )

    def predicting(self, field: str) -> "TableSpec":
        """Return a copy with categorical `field` as the label and the old label as pass-through."""
        if field not in self.categorical:
            raise ValueError(
                f"{field!r} is not one of the categorical fields {self.categorical}"
            )
        base_fields = self.ignoring(self.named(Role.LABEL)).fields
        return replace(
            self, fields={**base_fields, field: Role.LABEL}, classes=(), label_suffix=""
        )

    def require_columns(self, columns: Sequence[str]) -> None:
        """Raise ValueError if any declared field is missing from `columns`."""
        if missing := [name for name in self.fields if name not in columns]:
            raise ValueError(f"the spec names columns that the table lacks: {missing}")

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> "TableSpec":
        return cls(**json.loads(json_str))


# Table spec for census records.
CENSUS = TableSpec(
    fields={
        "age": Role.NUMERIC,
        "workclass": Role.CATEGORICAL,
        "fnlwgt": Role.NUMERIC,
        "education": Role.CATEGORICAL,
        "education_num": Role.NUMERIC,
        "marital_status": Role.CATEGORICAL,
        "occupation": Role.CATEGORICAL,
        "relationship": Role.CATEGORICAL,
        "race": Role.CATEGORICAL,
        "sex": Role.CATEGORICAL,
        "capital_gain": Role.NUMERIC,
        "capital_loss": Role.NUMERIC,
        "hours_per_week": Role.NUMERIC,
        "native_country": Role.CATEGORICAL,
        "income": Role.LABEL,
    },
    missing_markers=("?",),
    classes=("low", "high"),
    label_suffix=".",
)
