"""clinlake: clinical and subscription analytics as Spark DataFrame jobs.

The package turns the raw tables of a telehealth hormone-therapy service
(patients, subscriptions, lab results, visits, a state policy seed and a
guideline corpus) into layered tables, reports, data-quality results and
retrieval prompts.  Every job is a function from DataFrames (or a source
folder) to a DataFrame; Catalyst plans the work.

Sub-packages:

* ``sources``   -- declared schemas, readers and table writers.
* ``functions`` -- column expressions shared by the jobs.
* ``operators`` -- reusable operators: latest-version merges, data checks,
  text chunking, personal-data redaction, vector search, synthetic data.
* ``plans``     -- the layered models, reports, serving lookups and jobs.
* ``streaming`` -- Structured Streaming versions of the delivery jobs.
"""

from clinlake.config import DEFAULT_AS_OF, DEFAULT_LOADED_AT

__all__ = ["DEFAULT_AS_OF", "DEFAULT_LOADED_AT"]
