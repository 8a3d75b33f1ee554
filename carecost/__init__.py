"""carecost: Medicare-style procedure price analytics on Spark.

The package turns provider-level billing rows into average prices per location and
procedure, reconciles procedure codes with a catalog and model-generated descriptions,
expands abbreviations, geocodes providers and answers price lookups singly, in bulk or
as a stream. Every operator is a ``DataFrame -> DataFrame`` function (or a ``Column``
builder) so that jobs stay one lazy Catalyst plan.

Subpackages:

- ``sources``: readers and versioned table writers.
- ``functions``: column expressions (ZIP cleaning, abbreviation expansion, JSON repair, geo).
- ``operators``: the building blocks (cleaning, pricing, lookups, catalog, text, generation,
  geocoding, quality reports, analytics).
- ``plans``: whole jobs and one entry point per named query, each taking a folder of tables.
- ``streaming``: Structured Streaming versions of ingestion, price upkeep and lookups.
"""

__version__ = "0.1.0"
