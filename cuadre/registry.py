"""Every query by name. A query takes a session and the folder of the input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cuadre.ingest import queries as ingest
from cuadre.learning import queries as learning
from cuadre.marts import queries as marts
from cuadre.plans import queries as plans
from cuadre.quality import queries as quality
from cuadre.receipts import queries as receipts
from cuadre.staging import queries as staging
from cuadre.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        staging,
        quality,
        marts,
        learning,
        plans,
        streaming,
        receipts,
    )
    for name, function in vars(module).items()
    if inspect.getmodule(function) is module and not name.startswith("_")
}
