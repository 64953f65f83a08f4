"""The mart layer: tables modeled for dashboards and applications."""
