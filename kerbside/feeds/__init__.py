"""Feed schemas and the decoders that convert messages to table rows."""
