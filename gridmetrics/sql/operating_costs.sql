-- Annual operating costs per region, technology and cost component (million USD).
SELECT model, region, category, component, cost_musd FROM opex
