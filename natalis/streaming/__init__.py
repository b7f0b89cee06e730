"""Structured Streaming jobs: survey records arriving over time, processed exactly once.

Each job reads a survey table as a file stream, keeps exact state (distinct keys,
latest versions) in Spark's checkpointed state store, and writes to a
fault-tolerant sink under the shared work folder. A restart with the same
checkpoint resumes where it stopped; a batch replayed after a failure writes the
same result. The reported tables are batch aggregations over the sinks.
"""
