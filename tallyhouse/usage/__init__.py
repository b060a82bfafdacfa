"""Product usage analytics: activity, funnels, retention, sessions and adoption."""
