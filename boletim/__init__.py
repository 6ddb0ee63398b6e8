"""Spark jobs for a daily public-health surveillance panel.

The panel holds one row per place (nation, state, municipality) per report
date, with cumulative and new counts already computed by the publisher.  The
package loads the delimited extracts into a partitioned columnar table, takes
national, state and municipal snapshots, derives incidence, case-fatality and
mortality, runs consistency checks and rollups, and publishes reports to
catalog tables, Parquet folders, message topics and the console.

Every job is a plain ``DataFrame -> DataFrame`` composition of Spark SQL
operators, so Catalyst prunes columns, pushes filters into the scan and keeps
the work inside whole-stage code generation.
"""

__all__ = ["schema", "functions", "sources", "operators", "plans", "sinks", "streaming"]
