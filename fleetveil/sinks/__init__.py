"""Writers and message publishers."""
