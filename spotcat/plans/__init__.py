"""End-to-end jobs and the named queries built on the lazily derived pipeline."""

from spotcat.plans.pipeline import PricePipeline

__all__ = ["PricePipeline"]
