WITH sides AS (
    SELECT RefId, LocalDate, paymentMethod1,
           [Item_SubTotal, Item_Discount, Item_Total, Item_Tax] AS of_items,
           [Order_SubTotal, Order_Discount, Order_Total, Order_Tax] AS of_order
    FROM recon_item_totals
    FULL JOIN recon_order_totals USING (RefId, LocalDate)
),
compared AS (
    SELECT *, [list_sum([0, of_items[n], -of_order[n]]) FOR n IN [1, 2, 3, 4]] AS gaps FROM sides
),
rounded AS (
    SELECT *, list_max([abs(gap) FOR gap IN gaps]) > 0.001 AS anomalous,
           [round(x::DECIMAL(30, 8), 2)::DOUBLE FOR x IN of_items || of_order || gaps] AS cents
    FROM compared
)
SELECT if(anomalous, '❌ Anomaly', '✅ Matched') AS Match_Status, RefId, LocalDate, paymentMethod1,
       cents[1] AS Item_SubTotal, cents[5] AS Order_SubTotal, cents[9] AS SubTotal_Difference,
       cents[2] AS Item_Discount, cents[6] AS Order_Discount, cents[10] AS Discount_Difference,
       cents[3] AS Item_Total, cents[7] AS Order_Total, cents[11] AS Total_Difference,
       cents[4] AS Item_Tax, cents[8] AS Order_Tax, cents[12] AS Tax_Difference,
       anomalous AS Is_Anomaly
FROM rounded
