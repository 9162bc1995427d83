"""Persist fitted models for later scoring. A model is a dataclass of plain values, serialized as JSON."""

import json
from dataclasses import asdict
from typing import TypeVar

from almanark.sources.literals import create_literal_df
from almanark.sources.table import Table

Model = TypeVar("Model")


def save_model(model: object, table: Table) -> None:
    """Overwrite the model stored in the table. Concurrent readers continue to see the previous version."""
    row = (type(model).__name__, json.dumps(asdict(model)))
    table.replace(
        create_literal_df(table.spark, [row], "kind string, parameters string")
    )


def load_model(model_class: type[Model], table: Table) -> Model:
    """Load the model stored in the table, raising ``TypeError`` if it is not a ``model_class``."""
    row = table.read().first()
    if row.kind != model_class.__name__:
        raise TypeError(
            f"{table.location} holds a {row.kind}, not a {model_class.__name__}"
        )
    return model_class(**json.loads(row.parameters))
