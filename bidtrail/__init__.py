"""Spark pipelines that measure one traffic source's contribution to a group of auction houses."""

from bidtrail.settings import Settings

__all__ = ["Settings"]
