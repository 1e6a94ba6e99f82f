SELECT refId AS RefId, localDate AS LocalDate, max(paymentMethod1) AS paymentMethod1,
       sum(subTotal) AS Order_SubTotal, sum(discount) AS Order_Discount,
       sum(total) AS Order_Total, sum(tax) AS Order_Tax
FROM order_fact
WHERE paymentStatus = 'COMPLETED'
GROUP BY ALL
