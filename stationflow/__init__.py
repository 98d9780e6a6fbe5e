"""stationflow: a Spark batch and streaming job for daily weather-station data.

The library turns a raw station catalog (CSV text lines) into a typed lookup
table, types daily observations, enriches them with station names and
coordinates, reports what could not be used, computes temperature extremes
inside a geographic box and publishes the result as a flat report and as a
versioned cell table keyed by place and date.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
native Spark SQL expressions, so Catalyst can prune columns, push filters
to the scan and keep the work inside whole-stage code generation.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
