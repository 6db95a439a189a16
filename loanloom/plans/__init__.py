"""Multi-step pipelines: the warehouse load, from extraction to watermark update, and its logs."""
