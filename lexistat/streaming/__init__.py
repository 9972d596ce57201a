"""Streaming and incremental jobs: counts, rankings and reports over arriving file versions."""
