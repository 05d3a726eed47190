"""Streaming queries that update warehouse tables as tracker files arrive.

Events can arrive weeks late and must not be dropped, so no watermarks are used. State is therefore stored by key
in RocksDB rather than in memory, and each micro-batch accesses only its own keys.
"""
