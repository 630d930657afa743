"""Connected components of links between ids."""

from modspark.operators.components import connected_components

__all__ = ["connected_components"]
