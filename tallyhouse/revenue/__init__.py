"""Current and point-in-time recurring revenue metrics."""
