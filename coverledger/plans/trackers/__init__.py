"""Monthly metrics for agents, managers, regional directors and the channel."""
