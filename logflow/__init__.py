"""logflow: syslog shipping and log loading as Spark jobs.

The package turns rotated syslog files into enriched JSON messages, loads
topic messages into a seven-column log table (one table, or one shard per
receipt day) while keeping malformed messages as error rows, archives the raw
stream as text, and runs fleet reports over the decoded rows.

Layout:

* ``functions``  - column expressions (JSON decode, escaping, syslog grammar,
  time inference, host keys).
* ``operators``  - DataFrame to DataFrame transforms built from them.
* ``sources``    - table and stream readers with fixed schemas.
* ``sinks``      - log tables, shard tables and the text archive.
* ``streaming``  - the long-running ship, load and archive queries.
* ``plans``      - ready-to-run jobs taking ``(spark, data_dir)``.
"""

from logflow.session import configure_session, scratch_dir

__all__ = ["configure_session", "scratch_dir"]
