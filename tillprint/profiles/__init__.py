"""Customer profiles, suggested actions and contact lists."""
