"""End-to-end pipelines that compose operators over ``Inputs``."""
