"""Multi-step pipelines that persist each step's output and can resume from any step."""
