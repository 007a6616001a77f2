"""lakegate: Spark jobs that turn raw event streams and monthly trip files into trusted tables.

Sub-packages:

* ``sources``   - reading landed tables and files, writing tables, files and message folders.
* ``functions`` - Column-level helpers (keys, JSON text, dates, text, arrays, casts).
* ``operators`` - reusable DataFrame operators (dedupe, fill, checks, merges, history).
* ``plans``     - the named jobs: event gate, event marts, taxi star schema, retry replay, ...
* ``streaming`` - Structured Streaming forms of the gate and the event-time window jobs.
"""

__version__ = "0.1.0"
