"""Vehicle telemetry on Spark: publish positions, ingest them, and analyse roads and trips."""

__version__ = "0.1.0"
