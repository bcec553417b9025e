"""Registry of queries by name. Each query takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from touchline.deliveries import queries as deliveries
from touchline.learning import queries as learning
from touchline.measures import queries as measures
from touchline.model import queries as model
from touchline.plans import queries as plans
from touchline.quality import queries as quality
from touchline.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (model, quality, measures, plans, deliveries, streaming, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
