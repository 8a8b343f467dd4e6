"""Jobs on ``treatments``, the registry's table of intake forms."""
